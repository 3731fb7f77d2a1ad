-- uses: served_requests as probes
-- uses: point_in_time as featured
-- uses: with_vectors
SELECT
    request_id, user_id, track_id, request_ts_epoch,
    vector AS offline_vector,
    [coalesce(x, 0::FLOAT) FOR x IN [
        features.user_skip_rate_7d, features.user_plays_7d::FLOAT, features.user_avg_play_ms,
        features.track_lifetime_plays::FLOAT, features.track_lifetime_skip_rate, features.genre::FLOAT,
        features.tempo, features.track_plays_last_1h::FLOAT, features.track_skips_last_1h::FLOAT,
        features.hour_of_day::FLOAT, features.is_weekend::INTEGER::FLOAT
    ]] AS served_vector,
    [offline_vector, served_vector] AS vectors
FROM with_vectors
