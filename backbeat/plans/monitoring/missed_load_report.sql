-- uses: user_history
-- uses: track_history
-- uses: realtime_history
WITH stored(view_name, entity_id, event_timestamp, cadence) AS (
    SELECT 'user_stats', user_id, event_timestamp, INTERVAL 1 DAY FROM user_history
    UNION ALL
    SELECT 'track_stats', track_id, event_timestamp, INTERVAL 1 DAY FROM track_history
    UNION ALL
    SELECT 'track_realtime', track_id, event_timestamp, INTERVAL 1 HOUR FROM realtime_history
),
due AS (
    SELECT view_name, unnest(generate_series(min(event_timestamp), max(event_timestamp), cadence)) AS due_at
    FROM stored
    WHERE event_timestamp = time_bucket(cadence, event_timestamp)
    GROUP BY view_name, cadence
)
SELECT due.view_name, due_at, count(event_timestamp) AS n_rows, count(DISTINCT entity_id) AS n_keys
FROM due LEFT JOIN stored ON due.view_name = stored.view_name AND due_at = event_timestamp
GROUP BY ALL
