-- The rows of `featured` with their features in model order: as they are, and with null as 0.
SELECT
    *,
    [
        user_skip_rate_7d, user_plays_7d::FLOAT, user_avg_play_ms, track_lifetime_plays::FLOAT,
        track_lifetime_skip_rate, genre::FLOAT, tempo, track_plays_last_1h::FLOAT,
        track_skips_last_1h::FLOAT, hour_of_day::FLOAT, is_weekend::INTEGER::FLOAT
    ] AS raw_vector,
    [coalesce(x, 0::FLOAT) FOR x IN raw_vector] AS vector
FROM featured
