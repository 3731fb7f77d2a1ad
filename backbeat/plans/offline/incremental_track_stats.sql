-- uses: utc_plays
-- uses: track_history
WITH base AS (
    SELECT * FROM track_history
    WHERE track_id IS NOT NULL AND event_timestamp < TIMESTAMP '2024-06-16'
        AND track_lifetime_plays IS NOT NULL AND track_lifetime_skip_rate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY track_id
        ORDER BY event_timestamp DESC, track_lifetime_plays DESC, track_lifetime_skip_rate DESC,
            genre DESC NULLS LAST, tempo DESC NULLS LAST
    )
),
added AS (
    SELECT p.track_id, count(*) AS n_plays, count(*) FILTER (skipped) AS n_skips
    FROM utc_plays p LEFT JOIN base b ON p.track_id = b.track_id
    WHERE p.track_id IS NOT NULL AND p.event_timestamp < TIMESTAMP '2024-06-16'
        AND (b.track_id IS NULL OR p.event_timestamp >= b.event_timestamp)
    GROUP BY p.track_id
),
totals AS (
    SELECT
        track_id, genre, tempo,
        coalesce(track_lifetime_plays, 0) + coalesce(n_plays, 0) AS all_plays,
        coalesce(track_lifetime_plays * track_lifetime_skip_rate::DOUBLE, 0) + coalesce(n_skips, 0)
            AS all_skips
    FROM base FULL JOIN added USING (track_id)
)
SELECT
    track_id,
    TIMESTAMP '2024-06-16' AS event_timestamp,
    all_plays AS track_lifetime_plays,
    (all_skips / nullif(all_plays, 0))::FLOAT AS track_lifetime_skip_rate,
    genre,
    tempo
FROM totals
