-- One row per track and time: the one with the greatest counts.
-- uses: realtime_history
SELECT *, struct_pack(track_plays_last_1h, track_skips_last_1h) AS held
FROM realtime_history
WHERE track_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY track_id, event_timestamp
    ORDER BY track_plays_last_1h DESC NULLS LAST, track_skips_last_1h DESC NULLS LAST
)
