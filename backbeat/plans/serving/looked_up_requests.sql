-- Each request with the online features of its user and track, and the times of their rows.
-- uses: newest_rows
SELECT
    q.*,
    u.user_skip_rate_7d, u.user_plays_7d, u.user_avg_play_ms,
    t.track_lifetime_plays, t.track_lifetime_skip_rate, t.genre, t.tempo,
    r.track_plays_last_1h, r.track_skips_last_1h,
    hour(make_timestamp(request_ts_epoch * 1000000))::INTEGER AS hour_of_day,
    isodow(make_timestamp(request_ts_epoch * 1000000)) >= 6 AS is_weekend,
    u.event_timestamp AS user_time, t.event_timestamp AS track_time, r.event_timestamp AS realtime_time
FROM predict_requests q
LEFT JOIN newest_rows u ON u.view_name = 'user_stats' AND u.entity_id = user_id
LEFT JOIN newest_rows t ON t.view_name = 'track_stats' AND t.entity_id = track_id
LEFT JOIN newest_rows r ON r.view_name = 'track_realtime' AND r.entity_id = track_id
