-- uses: live_plays
SELECT
    topic_partition, topic_offset, event_id, event_timestamp, skipped AS label,
    user_id, track_id, event_timestamp AS probe_time
FROM live_plays
