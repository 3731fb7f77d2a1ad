-- Lists compare null equal to null.
-- uses: served_requests as probes
-- uses: point_in_time
WITH compared AS (
    SELECT
        probe_time, 'user_stats' AS view_name, user_id AS entity_id,
        [features.user_skip_rate_7d::DOUBLE, features.user_plays_7d, features.user_avg_play_ms] AS served,
        [user_skip_rate_7d::DOUBLE, user_plays_7d, user_avg_play_ms] AS expected
    FROM point_in_time
    UNION ALL
    SELECT
        probe_time, 'track_stats', track_id,
        [features.track_lifetime_plays::DOUBLE, features.track_lifetime_skip_rate, features.genre,
            features.tempo],
        [track_lifetime_plays::DOUBLE, track_lifetime_skip_rate, genre, tempo]
    FROM point_in_time
    UNION ALL
    SELECT
        probe_time, 'track_realtime', track_id,
        [features.track_plays_last_1h::DOUBLE, features.track_skips_last_1h],
        [track_plays_last_1h::DOUBLE, track_skips_last_1h]
    FROM point_in_time
),
ever_stored(view_name, entity_id, event_timestamp, held) AS (
    SELECT 'user_stats', user_id, event_timestamp,
        [user_skip_rate_7d::DOUBLE, user_plays_7d, user_avg_play_ms]
    FROM user_history
    UNION ALL
    SELECT 'track_stats', track_id, event_timestamp,
        [track_lifetime_plays::DOUBLE, track_lifetime_skip_rate, genre, tempo]
    FROM track_history
    UNION ALL
    SELECT 'track_realtime', track_id, event_timestamp, [track_plays_last_1h::DOUBLE, track_skips_last_1h]
    FROM realtime_history
)
SELECT request_date, view_name, cause, count(*) AS n_requests
FROM (
    SELECT probe_time::DATE AS request_date, view_name, CASE
        WHEN served IS NOT DISTINCT FROM expected THEN 'ok'
        WHEN list_count(served) = 0 THEN 'missing_online'
        WHEN EXISTS (
            SELECT 1 FROM ever_stored s
            WHERE s.view_name = c.view_name AND s.entity_id = c.entity_id
                AND event_timestamp <= probe_time AND held IS NOT DISTINCT FROM served
        ) THEN 'stale'
        ELSE 'unexplained'
    END AS cause
    FROM compared c
)
GROUP BY ALL
