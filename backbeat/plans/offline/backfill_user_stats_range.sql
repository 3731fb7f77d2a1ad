-- uses: utc_plays
-- uses: user_history
SELECT * FROM user_history
WHERE (event_timestamp BETWEEN TIMESTAMP '2024-05-22' AND TIMESTAMP '2024-05-26') IS NOT TRUE
UNION ALL
SELECT
    user_id, snapshot, (count(*) FILTER (skipped) / count(*))::FLOAT, count(*),
    coalesce(avg(played_ms), 0)::FLOAT
FROM utc_plays
JOIN generate_series(TIMESTAMP '2024-05-22', TIMESTAMP '2024-05-26', INTERVAL 1 DAY) days(snapshot)
    ON event_timestamp >= snapshot - INTERVAL 7 DAY AND event_timestamp < snapshot
GROUP BY user_id, snapshot
