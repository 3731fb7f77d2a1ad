-- uses: checked_messages
SELECT * EXCLUDE (payload, reason) FROM checked_messages WHERE reason IS NULL
