-- uses: merge_pushes_into_offline
SELECT * FROM merge_pushes_into_offline
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY track_id)
