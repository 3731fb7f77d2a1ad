-- uses: served_requests
-- uses: utc_plays
SELECT
    request_id, user_id, track_id, request_ts_epoch, p_skip,
    event_id, event_timestamp AS played_at, skipped AS label
FROM served_requests JOIN utc_plays USING (user_id, track_id)
WHERE event_timestamp >= probe_time AND event_timestamp < probe_time + INTERVAL 10 MINUTE
