-- The track view of `events`.
-- uses: midnights
WITH seen AS (
    SELECT track_id, snapshot, genre, skipped
    FROM events JOIN midnights ON event_timestamp < snapshot
),
by_genre AS (
    SELECT track_id, snapshot, genre AS tag, count(*) AS n_plays, count(*) FILTER (skipped) AS n_skips
    FROM seen
    GROUP BY ALL
)
SELECT
    track_id,
    snapshot AS event_timestamp,
    sum(n_plays)::BIGINT AS track_lifetime_plays,
    (sum(n_skips) / sum(n_plays))::FLOAT AS track_lifetime_skip_rate,
    coalesce(list_position(
        ['classical', 'electronic', 'hip-hop', 'jazz', 'pop', 'rock'],
        first(tag ORDER BY n_plays DESC, tag) FILTER (tag IS NOT NULL)
    ), 0) - 1 AS genre,
    (60 + ('0x' || md5(track_id)[:8])::BIGINT % 120)::FLOAT AS tempo
FROM by_genre
GROUP BY track_id, snapshot
