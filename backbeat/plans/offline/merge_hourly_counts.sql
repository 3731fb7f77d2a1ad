-- uses: realtime_rows
SELECT
    track_id,
    (event_timestamp - INTERVAL 1 HOUR)::DATE AS play_date,
    count(*) AS n_hours,
    coalesce(sum(track_plays_last_1h), 0)::BIGINT AS n_plays,
    coalesce(sum(track_skips_last_1h), 0)::BIGINT AS n_skips
FROM realtime_rows
WHERE event_timestamp = date_trunc('hour', event_timestamp)
GROUP BY ALL
