-- The rows of `probes` with the eleven features that were known at their probe_time.
-- uses: user_rows
-- uses: track_rows
-- uses: realtime_rows
SELECT
    p.*,
    unnest(CASE WHEN u.event_timestamp >= probe_time - INTERVAL 2 DAY THEN u.held END),
    unnest(CASE WHEN t.event_timestamp >= probe_time - INTERVAL 2 DAY THEN t.held END),
    unnest(CASE WHEN r.event_timestamp >= probe_time - INTERVAL 2 HOUR THEN r.held END),
    hour(probe_time)::INTEGER AS hour_of_day,
    isodow(probe_time) >= 6 AS is_weekend
FROM probes p
ASOF LEFT JOIN user_rows u ON p.user_id = u.user_id AND probe_time >= u.event_timestamp
ASOF LEFT JOIN track_rows t ON p.track_id = t.track_id AND probe_time >= t.event_timestamp
ASOF LEFT JOIN realtime_rows r ON p.track_id = r.track_id AND probe_time >= r.event_timestamp
