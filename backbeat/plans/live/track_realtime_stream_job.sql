-- uses: sliding_counts_stream
SELECT * FROM sliding_counts_stream
QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY track_id)
