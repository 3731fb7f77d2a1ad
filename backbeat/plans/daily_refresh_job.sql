-- uses: history_and_archive as events
-- uses: user_snapshots
-- uses: track_snapshots
-- uses: track_hours
SELECT * FROM (
    SELECT 'user_stats' AS view_name, user_id AS entity_id, * EXCLUDE (user_id) FROM user_snapshots
    UNION ALL BY NAME
    SELECT 'track_stats' AS view_name, track_id AS entity_id, * EXCLUDE (track_id) FROM track_snapshots
    UNION ALL BY NAME
    SELECT 'track_realtime' AS view_name, track_id AS entity_id, * EXCLUDE (track_id) FROM track_hours
)
WHERE entity_id IS NOT NULL
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY view_name, entity_id)
