SELECT
    genre,
    coalesce(list_position(['classical', 'electronic', 'hip-hop', 'jazz', 'pop', 'rock'], genre), 0) - 1
        AS genre_code,
    count(*) AS n_plays,
    count(DISTINCT track_id) AS n_tracks,
    count(*) / (SELECT count(*) FROM plays) AS play_share
FROM plays
GROUP BY genre
