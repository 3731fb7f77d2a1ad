-- uses: utc_plays
-- uses: realtime_rows
SELECT
    event_id,
    p.track_id,
    p.event_timestamp,
    r.event_timestamp AS feature_timestamp,
    epoch_us(p.event_timestamp) - epoch_us(r.event_timestamp) AS age_us,
    track_plays_last_1h,
    track_skips_last_1h
FROM (SELECT *, row_number() OVER () AS play_number FROM utc_plays) p
LEFT JOIN realtime_rows r ON p.track_id = r.track_id
    AND r.event_timestamp BETWEEN p.event_timestamp - INTERVAL 2 HOUR AND p.event_timestamp
QUALIFY 1 = row_number() OVER (PARTITION BY play_number ORDER BY r.event_timestamp DESC)
