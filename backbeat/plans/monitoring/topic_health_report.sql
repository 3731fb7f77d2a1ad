-- uses: checked_messages
SELECT
    topic_partition,
    date_trunc('hour', m.appended_at) + INTERVAL 1 HOUR AS hour_end,
    count(*) AS n_messages,
    count(reason) AS n_invalid,
    count(*) FILTER (reason IS NULL AND message_key IS DISTINCT FROM track_id) AS n_wrong_key,
    count(*) FILTER (reason IS NULL AND m.appended_at > event_timestamp + INTERVAL 30 SECOND) AS n_late,
    count(*) FILTER (reason IS NULL AND m.appended_at < event_timestamp) AS n_early,
    max(date_diff('microsecond', event_timestamp, m.appended_at)) FILTER (reason IS NULL) / 1000000
        AS max_delay_seconds
FROM checked_messages m JOIN play_messages USING (topic_partition, topic_offset)
GROUP BY ALL
