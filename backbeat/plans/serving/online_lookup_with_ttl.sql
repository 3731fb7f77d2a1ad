-- uses: looked_up_requests
SELECT
    request_id, user_id, track_id, request_ts_epoch,
    unnest(CASE WHEN user_fresh THEN struct_pack(user_skip_rate_7d, user_plays_7d, user_avg_play_ms) END),
    unnest(CASE WHEN track_fresh
        THEN struct_pack(track_lifetime_plays, track_lifetime_skip_rate, genre, tempo) END),
    unnest(CASE WHEN realtime_fresh THEN struct_pack(track_plays_last_1h, track_skips_last_1h) END),
    hour_of_day, is_weekend,
    CASE user_fresh WHEN true THEN 'present' WHEN false THEN 'expired' ELSE 'not_found' END
        AS user_stats_status,
    CASE track_fresh WHEN true THEN 'present' WHEN false THEN 'expired' ELSE 'not_found' END
        AS track_stats_status,
    CASE realtime_fresh WHEN true THEN 'present' WHEN false THEN 'expired' ELSE 'not_found' END
        AS track_realtime_status
FROM (
    SELECT
        *,
        make_timestamp(request_ts_epoch * 1000000) AS requested_at,
        user_time >= requested_at - INTERVAL 2 DAY AS user_fresh,
        track_time >= requested_at - INTERVAL 2 DAY AS track_fresh,
        realtime_time >= requested_at - INTERVAL 2 HOUR AS realtime_fresh
    FROM looked_up_requests
)
