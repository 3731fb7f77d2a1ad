-- uses: utc_plays as events
-- uses: midnights
SELECT
    user_id,
    snapshot AS event_timestamp,
    count(DISTINCT track_id) AS n_tracks,
    ((count(*) - count(DISTINCT track_id)) / count(*))::FLOAT AS repeat_share
FROM events e
JOIN midnights ON e.event_timestamp >= snapshot - INTERVAL 7 DAY AND e.event_timestamp < snapshot
WHERE days_in >= 7 AND user_id IS NOT NULL AND track_id IS NOT NULL
GROUP BY user_id, snapshot
