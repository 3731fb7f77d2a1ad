-- uses: utc_plays
-- uses: live_plays
SELECT
    track_id,
    count(*) AS track_lifetime_plays,
    (count(*) FILTER (skipped) / count(*))::FLOAT AS track_lifetime_skip_rate,
    max(event_timestamp) AS last_played_at
FROM (SELECT * FROM utc_plays UNION ALL BY NAME SELECT * FROM live_plays)
WHERE track_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY track_id
