-- uses: served_requests
-- uses: utc_plays
SELECT * EXCLUDE (features, event_id, played_at, label), unnest(features), event_id, played_at, label
FROM (
    SELECT s.* EXCLUDE (probe_time, request_number), event_id, event_timestamp AS played_at, skipped AS label
    FROM (SELECT *, row_number() OVER () AS request_number FROM served_requests) s
    LEFT JOIN utc_plays p ON s.user_id = p.user_id AND s.track_id = p.track_id
        AND event_timestamp >= probe_time AND event_timestamp < probe_time + INTERVAL 10 MINUTE
    QUALIFY 1 = row_number() OVER (PARTITION BY request_number ORDER BY event_timestamp, event_id)
)
