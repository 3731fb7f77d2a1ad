-- uses: checked_messages
SELECT topic_partition, topic_offset, payload, reason FROM checked_messages WHERE reason IS NOT NULL
