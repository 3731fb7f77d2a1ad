-- uses: view_rows
SELECT * FROM view_rows
WHERE event_timestamp BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-06-15'
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY view_name, entity_id)
