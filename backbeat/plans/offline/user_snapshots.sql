-- The user view of `events`.
-- uses: midnights
SELECT
    user_id,
    snapshot AS event_timestamp,
    (count(*) FILTER (skipped) / count(*))::FLOAT AS user_skip_rate_7d,
    count(*) AS user_plays_7d,
    coalesce(avg(played_ms), 0)::FLOAT AS user_avg_play_ms
FROM events e
JOIN midnights ON e.event_timestamp >= snapshot - INTERVAL 7 DAY AND e.event_timestamp < snapshot
WHERE days_in >= 7
GROUP BY user_id, snapshot
