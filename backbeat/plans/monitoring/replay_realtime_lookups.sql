-- uses: realtime_history
-- uses: utc_pushes
WITH stored AS (
    SELECT *, event_timestamp AS readable_at, 'offline' AS origin FROM realtime_history
    UNION ALL BY NAME
    SELECT *, event_timestamp + INTERVAL 30 SECOND AS readable_at, 'push' AS origin FROM utc_pushes
)
SELECT
    q.* EXCLUDE (request_number), event_timestamp AS feature_timestamp,
    track_plays_last_1h, track_skips_last_1h, origin
FROM (SELECT *, row_number() OVER () AS request_number FROM predict_requests) q
LEFT JOIN stored s ON q.track_id = s.track_id AND readable_at <= make_timestamp(request_ts_epoch * 1000000)
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_number
    ORDER BY event_timestamp DESC, push_id DESC NULLS LAST, track_plays_last_1h DESC NULLS LAST,
        track_skips_last_1h DESC NULLS LAST
)
