-- uses: delivered_plays as events
-- uses: window_members
SELECT
    track_id,
    window_end AS event_timestamp,
    count(*) AS track_plays_last_1h,
    count(*) FILTER (skipped) AS track_skips_last_1h
FROM window_members
WHERE (watermark IS NULL OR window_end > watermark)
    AND window_end <= (SELECT max(event_timestamp) FROM events) - INTERVAL 30 SECOND
GROUP BY track_id, window_end
