-- uses: utc_pushes
-- uses: live_plays
SELECT
    *, coalesce(track_plays_last_1h = recount_plays AND track_skips_last_1h = recount_skips, false) AS agrees
FROM (
    SELECT w.*, count(p.track_id) AS recount_plays, count(*) FILTER (skipped) AS recount_skips
    FROM utc_pushes w
    LEFT JOIN live_plays p ON p.track_id = w.track_id
        AND p.event_timestamp >= w.event_timestamp - INTERVAL 1 HOUR
        AND p.event_timestamp < w.event_timestamp
    WHERE w.track_id IS NOT NULL AND w.event_timestamp IS NOT NULL
    GROUP BY ALL
)
