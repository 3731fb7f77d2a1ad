-- uses: play_labels
SELECT * FROM (SELECT DISTINCT * EXCLUDE (probe_time) FROM play_labels)
WHERE label IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY md5(event_id), event_id
LIMIT 10000
