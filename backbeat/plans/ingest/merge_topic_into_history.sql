-- uses: utc_plays
-- uses: live_plays
SELECT DISTINCT *, 'history' AS origin FROM utc_plays
UNION ALL BY NAME
SELECT * EXCLUDE (topic_partition, topic_offset, appended_at), 'topic' AS origin
FROM live_plays ANTI JOIN plays USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id ORDER BY appended_at DESC, topic_partition DESC, topic_offset DESC
)
