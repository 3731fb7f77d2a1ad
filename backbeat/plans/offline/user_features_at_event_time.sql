-- uses: utc_plays
SELECT
    e.event_id,
    e.user_id,
    e.event_timestamp,
    (count(*) FILTER (p.skipped) / nullif(count(p.event_id), 0))::FLOAT AS user_skip_rate_7d,
    count(p.event_id) AS user_plays_7d,
    avg(p.played_ms)::FLOAT AS user_avg_play_ms
FROM (SELECT DISTINCT event_id, user_id, event_timestamp FROM utc_plays) e
LEFT JOIN utc_plays p ON p.user_id = e.user_id
    AND p.event_timestamp >= e.event_timestamp - INTERVAL 7 DAY
    AND p.event_timestamp < e.event_timestamp
WHERE e.user_id IS NOT NULL AND e.event_timestamp IS NOT NULL
GROUP BY ALL
