-- uses: utc_plays as events
-- uses: midnights
WITH commonest AS (
    SELECT track_id, snapshot, genre
    FROM events JOIN midnights ON event_timestamp < snapshot
    WHERE track_id IS NOT NULL AND genre IS NOT NULL
    GROUP BY track_id, snapshot, genre
    QUALIFY 1 = row_number() OVER (PARTITION BY track_id, snapshot ORDER BY count(*) DESC, genre)
)
SELECT
    today.track_id,
    today.snapshot AS event_timestamp,
    yesterday.genre AS old_genre,
    today.genre AS new_genre,
    list_has_any(
        [yesterday.genre, today.genre], ['classical', 'electronic', 'hip-hop', 'jazz', 'pop', 'rock']
    ) AS code_changed
FROM commonest today
JOIN commonest yesterday
    ON today.track_id = yesterday.track_id AND today.snapshot = yesterday.snapshot + INTERVAL 1 DAY
WHERE today.genre <> yesterday.genre
