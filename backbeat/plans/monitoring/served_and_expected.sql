-- Each served record once per feature, with the served value and the one that training sees.
-- uses: served_requests as probes
-- uses: point_in_time
SELECT probe_time, feature, served, expected
FROM (
    SELECT probe_time, unnest([
        {feature: 'user_skip_rate_7d', served: features.user_skip_rate_7d::DOUBLE,
            expected: user_skip_rate_7d::DOUBLE},
        ('user_plays_7d', features.user_plays_7d, user_plays_7d),
        ('user_avg_play_ms', features.user_avg_play_ms, user_avg_play_ms),
        ('track_lifetime_plays', features.track_lifetime_plays, track_lifetime_plays),
        ('track_lifetime_skip_rate', features.track_lifetime_skip_rate, track_lifetime_skip_rate),
        ('genre', features.genre, genre),
        ('tempo', features.tempo, tempo),
        ('track_plays_last_1h', features.track_plays_last_1h, track_plays_last_1h),
        ('track_skips_last_1h', features.track_skips_last_1h, track_skips_last_1h),
        ('hour_of_day', features.hour_of_day, hour_of_day),
        ('is_weekend', features.is_weekend::INTEGER, is_weekend::INTEGER)
    ], recursive := true)
    FROM point_in_time
)
