-- uses: utc_plays
SELECT track_id AS message_key, to_json(message)::VARCHAR AS payload
FROM (
    SELECT * REPLACE (
        regexp_replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '(\.000)?000$', '') || 'Z'
            AS event_timestamp
    )
    FROM utc_plays
) message
