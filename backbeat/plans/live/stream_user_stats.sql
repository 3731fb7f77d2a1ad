-- uses: utc_plays
SELECT
    user_id,
    snapshot AS event_timestamp,
    (count(*) FILTER (skipped) / count(*))::FLOAT AS user_skip_rate_7d,
    count(*) AS user_plays_7d,
    coalesce(avg(played_ms), 0)::FLOAT AS user_avg_play_ms
FROM (
    SELECT *, event_timestamp::DATE + to_days(unnest(range(1, 8))::INTEGER) AS snapshot
    FROM utc_plays
    WHERE user_id IS NOT NULL
)
WHERE snapshot <= (SELECT max(event_timestamp) FROM utc_plays WHERE user_id IS NOT NULL) - INTERVAL 30 SECOND
GROUP BY user_id, snapshot
