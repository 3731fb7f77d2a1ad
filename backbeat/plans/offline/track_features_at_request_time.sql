-- uses: utc_plays
-- uses: served_requests
SELECT
    r.track_id,
    request_ts_epoch,
    count(event_id) AS track_lifetime_plays,
    (count(*) FILTER (skipped) / nullif(count(event_id), 0))::FLOAT AS track_lifetime_skip_rate,
    count(*) FILTER (event_timestamp >= probe_time - INTERVAL 1 HOUR) AS track_plays_last_1h,
    count(*) FILTER (event_timestamp >= probe_time - INTERVAL 1 HOUR AND skipped)
        AS track_skips_last_1h
FROM (SELECT DISTINCT track_id, request_ts_epoch, probe_time FROM served_requests) r
LEFT JOIN utc_plays p ON p.track_id = r.track_id AND event_timestamp < probe_time
GROUP BY r.track_id, request_ts_epoch
