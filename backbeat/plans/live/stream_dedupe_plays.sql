-- uses: live_plays
SELECT * EXCLUDE (appended_at) FROM live_plays
QUALIFY event_id IS NULL
    OR 1 = row_number() OVER (PARTITION BY event_id ORDER BY appended_at, topic_partition, topic_offset)
