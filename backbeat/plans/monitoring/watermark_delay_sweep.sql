-- uses: live_plays
WITH clocked AS (
    SELECT event_timestamp, max(event_timestamp) OVER (
        ORDER BY epoch_us(appended_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM live_plays
),
losses AS (
    SELECT delay_seconds, len([
        k FOR k IN range(1, 61)
        IF date_trunc('minute', event_timestamp) + to_minutes(k) <= newest_before - to_seconds(delay_seconds)
    ]) AS lost
    FROM (SELECT *, unnest([0, 30, 120, 600, 3600]) AS delay_seconds FROM clocked)
)
SELECT
    delay_seconds,
    count(*) AS n_messages,
    count(*) FILTER (lost BETWEEN 1 AND 59) AS n_partly_late,
    count(*) FILTER (lost = 60) AS n_fully_late,
    sum(lost)::BIGINT AS n_lost_windows
FROM losses
GROUP BY delay_seconds
