-- The rows of all three views, by view_name and entity_id.
-- uses: user_rows
-- uses: track_rows
-- uses: realtime_rows
SELECT 'user_stats' AS view_name, user_id AS entity_id, * EXCLUDE (user_id, held) FROM user_rows
UNION ALL BY NAME
SELECT 'track_stats' AS view_name, track_id AS entity_id, * EXCLUDE (track_id, held) FROM track_rows
UNION ALL BY NAME
SELECT 'track_realtime' AS view_name, track_id AS entity_id, * EXCLUDE (track_id, held)
FROM realtime_rows
