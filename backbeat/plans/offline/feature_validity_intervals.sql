-- uses: track_rows
SELECT
    track_id,
    event_timestamp AS valid_from,
    least(
        lead(event_timestamp) OVER (PARTITION BY track_id ORDER BY event_timestamp),
        event_timestamp + INTERVAL 2 DAY + INTERVAL 1 MICROSECOND
    ) AS valid_to,
    track_lifetime_plays, track_lifetime_skip_rate, genre, tempo
FROM track_rows
