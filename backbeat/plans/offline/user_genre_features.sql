-- uses: utc_plays
WITH snapshots AS (
    SELECT user_id, genre, snapshot, count(*) AS n_plays, count(*) FILTER (skipped) AS n_skips
    FROM (
        SELECT *, event_timestamp::DATE + to_days(unnest(range(1, 8))::INTEGER) AS snapshot
        FROM utc_plays
    )
    GROUP BY ALL
)
SELECT
    event_id,
    snapshot AS feature_timestamp,
    n_plays AS user_genre_plays_7d,
    (n_skips / n_plays)::FLOAT AS user_genre_skip_rate_7d
FROM utc_plays p
LEFT JOIN snapshots s ON p.user_id = s.user_id AND p.genre = s.genre
    AND snapshot BETWEEN event_timestamp - INTERVAL 2 DAY AND event_timestamp
QUALIFY 1 = row_number() OVER (PARTITION BY event_id ORDER BY snapshot DESC)
