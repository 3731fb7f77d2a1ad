-- One row per user and time: the one with the greatest features.
-- uses: user_history
SELECT *, struct_pack(user_skip_rate_7d, user_plays_7d, user_avg_play_ms) AS held
FROM user_history
WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, event_timestamp
    ORDER BY user_skip_rate_7d DESC NULLS LAST, user_plays_7d DESC NULLS LAST,
        user_avg_play_ms DESC NULLS LAST
)
