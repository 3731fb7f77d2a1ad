-- uses: user_history
-- uses: track_history
-- uses: realtime_history
WITH stored(view_name, entity_id, event_timestamp, held, grid, out_of_range) AS (
    SELECT
        'user_stats', user_id, event_timestamp,
        [user_skip_rate_7d::DOUBLE, user_plays_7d, user_avg_play_ms], 'day',
        user_skip_rate_7d NOT BETWEEN 0 AND 1 OR user_plays_7d < 1
    FROM user_history
    UNION ALL
    SELECT
        'track_stats', track_id, event_timestamp,
        [track_lifetime_plays::DOUBLE, track_lifetime_skip_rate, genre, tempo], 'day',
        track_lifetime_skip_rate NOT BETWEEN 0 AND 1 OR track_lifetime_plays < 1
            OR genre NOT BETWEEN -1 AND 5 OR tempo NOT BETWEEN 60 AND 179
    FROM track_history
    UNION ALL
    SELECT
        'track_realtime', track_id, event_timestamp,
        [track_plays_last_1h::DOUBLE, track_skips_last_1h], 'hour',
        track_plays_last_1h < 1 OR track_skips_last_1h < 0 OR track_skips_last_1h > track_plays_last_1h
    FROM realtime_history
),
conflicts AS (
    SELECT view_name FROM stored
    WHERE entity_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY view_name, entity_id, event_timestamp
    HAVING count(DISTINCT held) > 1
)
SELECT
    view_name,
    count(*) AS n_rows,
    count(*) - count(entity_id) AS n_null_key,
    count(*) - count(event_timestamp) AS n_null_time,
    count(*) FILTER (list_count(held) < len(held)) AS n_null_feature,
    count(*) - count(DISTINCT (entity_id, event_timestamp, held)) AS n_repeats,
    (SELECT count(*) FROM conflicts c WHERE c.view_name = s.view_name) AS n_conflicts,
    count(*) FILTER (event_timestamp <> date_trunc(grid, event_timestamp)) AS n_off_grid,
    count(*) FILTER (out_of_range) AS n_out_of_range
FROM stored s
GROUP BY view_name
