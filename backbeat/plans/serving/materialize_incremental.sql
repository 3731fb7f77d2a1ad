-- uses: view_rows
SELECT *, CASE
    WHEN event_timestamp <= TIMESTAMP '2024-06-15' THEN TIMESTAMP '2024-06-15'
    WHEN event_timestamp <= TIMESTAMP '2024-06-16' THEN TIMESTAMP '2024-06-16'
    ELSE TIMESTAMP '2024-06-17'
END AS run_end
FROM view_rows
WHERE event_timestamp BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-06-17'
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY view_name, entity_id)
