-- The online store after all offline rows have been published.
-- uses: view_rows
SELECT * FROM view_rows
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY view_name, entity_id)
