-- Each user with each of the 50 most played tracks, on a weekend at 20:00.
-- uses: newest_rows
WITH candidates AS (
    SELECT
        t.entity_id AS track_id, t.track_lifetime_plays, t.track_lifetime_skip_rate, t.genre, t.tempo,
        r.track_plays_last_1h, r.track_skips_last_1h
    FROM newest_rows t
    LEFT JOIN newest_rows r ON r.view_name = 'track_realtime' AND r.entity_id = t.entity_id
    WHERE t.view_name = 'track_stats'
    ORDER BY t.track_lifetime_plays DESC NULLS LAST, t.entity_id
    LIMIT 50
)
SELECT
    entity_id AS user_id, user_skip_rate_7d, user_plays_7d, user_avg_play_ms,
    unnest((SELECT list(candidates) FROM candidates), recursive := true),
    20 AS hour_of_day, true AS is_weekend
FROM newest_rows
WHERE view_name = 'user_stats'
