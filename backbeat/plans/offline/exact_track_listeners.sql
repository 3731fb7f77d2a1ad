-- What approx_track_listeners estimates.
-- uses: utc_plays as events
-- uses: midnights
SELECT
    track_id, snapshot AS event_timestamp, count(*) AS n_plays,
    count(DISTINCT user_id) AS listeners_7d
FROM events e
JOIN midnights ON e.event_timestamp >= snapshot - INTERVAL 7 DAY AND e.event_timestamp < snapshot
WHERE days_in >= 7 AND user_id IS NOT NULL AND track_id IS NOT NULL
GROUP BY track_id, snapshot
