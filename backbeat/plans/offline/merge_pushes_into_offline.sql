-- uses: realtime_history
-- uses: utc_pushes
SELECT * FROM (SELECT * FROM realtime_history UNION ALL BY NAME SELECT * FROM utc_pushes)
WHERE track_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY track_id, event_timestamp
    ORDER BY push_id DESC NULLS LAST, track_plays_last_1h DESC NULLS LAST,
        track_skips_last_1h DESC NULLS LAST
)
