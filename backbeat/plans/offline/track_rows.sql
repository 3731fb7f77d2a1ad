-- One row per track and time: the one with the greatest features.
-- uses: track_history
SELECT *, struct_pack(track_lifetime_plays, track_lifetime_skip_rate, genre, tempo) AS held
FROM track_history
WHERE track_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY track_id, event_timestamp
    ORDER BY track_lifetime_plays DESC NULLS LAST, track_lifetime_skip_rate DESC NULLS LAST,
        genre DESC NULLS LAST, tempo DESC NULLS LAST
)
