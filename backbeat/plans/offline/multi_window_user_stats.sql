-- uses: utc_plays as events
-- uses: midnights
SELECT
    user_id,
    lookback_days,
    snapshot AS event_timestamp,
    count(*) AS n_plays,
    (count(*) FILTER (skipped) / count(*))::FLOAT AS skip_rate,
    coalesce(avg(played_ms), 0)::FLOAT AS avg_play_ms
FROM events e
JOIN (SELECT *, unnest([1, 7, 30]) AS lookback_days FROM midnights)
    ON e.event_timestamp >= snapshot - to_days(lookback_days) AND e.event_timestamp < snapshot
WHERE days_in >= lookback_days
GROUP BY user_id, lookback_days, snapshot
