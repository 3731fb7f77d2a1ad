-- Every message with its fields and the first rule that it breaks.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS body
    FROM play_messages
),
fields AS (
    SELECT
        topic_partition, topic_offset, payload, body,
        make_timestamp(epoch_us(appended_at)) AS appended_at,
        body ->> 'event_id' AS event_id,
        body ->> 'user_id' AS user_id,
        body ->> 'track_id' AS track_id,
        body ->> 'genre' AS genre,
        CASE WHEN regexp_full_match(
            body ->> 'event_timestamp',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)'
        ) THEN make_timestamp(epoch_us(try_cast(body ->> 'event_timestamp' AS TIMESTAMPTZ)))
        END AS event_timestamp,
        CASE WHEN json_type(body, 'played_ms') LIKE '%BIGINT'
            THEN try_cast(body ->> 'played_ms' AS BIGINT) END AS played_ms,
        CASE WHEN json_type(body, 'track_len_ms') LIKE '%BIGINT'
            THEN try_cast(body ->> 'track_len_ms' AS BIGINT) END AS track_len_ms,
        CASE WHEN json_type(body, 'skipped') = 'BOOLEAN'
            THEN (body ->> 'skipped') = 'true' END AS skipped,
        body ->> 'device' AS device
    FROM objects
)
SELECT * EXCLUDE (body), CASE
    WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
    WHEN event_timestamp IS NULL THEN 'bad_time'
    WHEN json_type(body, 'track_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_track'
    WHEN json_type(body, 'event_id') NOT IN ('VARCHAR', 'NULL')
        OR json_type(body, 'user_id') NOT IN ('VARCHAR', 'NULL')
        OR json_type(body, 'played_ms') <> 'NULL' AND played_ms IS NULL
        OR json_type(body, 'track_len_ms') <> 'NULL' AND track_len_ms IS NULL
        OR json_type(body, 'skipped') <> 'NULL' AND skipped IS NULL THEN 'bad_type'
    WHEN genre NOT IN ('synthwave', 'jazz', 'techno', 'ambient', 'pop') THEN 'bad_genre'
    WHEN device NOT IN ('android', 'ios') THEN 'bad_device'
END AS reason
FROM fields
