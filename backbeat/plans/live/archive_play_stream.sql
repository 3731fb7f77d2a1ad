-- uses: decode_play_messages
SELECT *, event_timestamp::DATE AS dt, hour(event_timestamp)::INTEGER AS hr FROM decode_play_messages
