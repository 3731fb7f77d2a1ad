-- uses: view_labels
WITH neighbours AS (
    SELECT
        view_name, entity_id, event_timestamp AS last_seen,
        lead(event_timestamp) OVER (PARTITION BY view_name, entity_id ORDER BY event_timestamp)
            AS next_seen
    FROM view_rows
    WHERE view_name <> 'track_realtime'
)
SELECT n.*, count(label_time) AS n_labels_lost
FROM neighbours n
LEFT JOIN view_labels l ON n.view_name = l.view_name AND n.entity_id = l.entity_id
    AND label_time > last_seen + INTERVAL 2 DAY AND label_time < next_seen
WHERE next_seen > last_seen + INTERVAL 2 DAY
GROUP BY ALL
