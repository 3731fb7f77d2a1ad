-- uses: track_hourly_job
-- uses: realtime_rows
SELECT
    track_id,
    event_timestamp,
    CASE
        WHEN s.track_id IS NULL THEN 'missing' WHEN r.track_id IS NULL THEN 'extra' ELSE 'changed'
    END AS difference,
    s.track_plays_last_1h AS stored_plays,
    s.track_skips_last_1h AS stored_skips,
    r.track_plays_last_1h AS rebuilt_plays,
    r.track_skips_last_1h AS rebuilt_skips
FROM realtime_rows s
FULL JOIN (SELECT * FROM track_hourly_job WHERE track_id IS NOT NULL) r USING (track_id, event_timestamp)
WHERE r.track_id IS NULL
    OR stored_plays IS DISTINCT FROM rebuilt_plays OR stored_skips IS DISTINCT FROM rebuilt_skips
