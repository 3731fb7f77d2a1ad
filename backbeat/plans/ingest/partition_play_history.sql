-- uses: utc_plays
SELECT
    event_timestamp::DATE AS dt,
    count(*) AS n_rows,
    count(DISTINCT event_id) AS n_events,
    count(*) FILTER (skipped) AS n_skips,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp
FROM utc_plays
GROUP BY dt
