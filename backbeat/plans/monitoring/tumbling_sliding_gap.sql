-- uses: track_hourly_job
-- uses: backfill_sliding_counts
SELECT
    track_id,
    count(*) AS n_labels,
    count(*) FILTER (hourly <> sliding) AS n_different,
    avg(hourly) AS mean_hourly,
    avg(sliding) AS mean_sliding,
    avg(abs(hourly - sliding)) AS mean_abs_diff
FROM (
    SELECT
        e.track_id,
        CASE WHEN h.event_timestamp >= e.event_timestamp - INTERVAL 2 HOUR
            THEN h.track_plays_last_1h ELSE 0 END AS hourly,
        coalesce(s.track_plays_last_1h, 0) AS sliding
    FROM events e
    ASOF LEFT JOIN track_hourly_job h ON e.track_id = h.track_id AND e.event_timestamp >= h.event_timestamp
    LEFT JOIN backfill_sliding_counts s
        ON e.track_id = s.track_id AND s.event_timestamp = date_trunc('minute', e.event_timestamp)
    WHERE e.track_id IS NOT NULL AND e.event_timestamp IS NOT NULL
)
GROUP BY track_id
