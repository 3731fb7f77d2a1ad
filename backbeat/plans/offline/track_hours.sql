-- The realtime view of `events`, by clock hour.
SELECT
    track_id,
    date_trunc('hour', e.event_timestamp) + INTERVAL 1 HOUR AS event_timestamp,
    count(*) AS track_plays_last_1h,
    count(*) FILTER (skipped) AS track_skips_last_1h
FROM events e
WHERE e.event_timestamp IS NOT NULL
GROUP BY 1, 2
