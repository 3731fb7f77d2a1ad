-- uses: utc_plays as events
-- uses: window_members
SELECT
    track_id,
    window_end AS event_timestamp,
    count(*) AS track_plays_last_1h,
    count(*) FILTER (skipped) AS track_skips_last_1h
FROM window_members
GROUP BY track_id, window_end
