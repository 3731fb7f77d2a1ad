-- uses: utc_plays
-- uses: live_plays
SELECT
    track_id,
    date_trunc('hour', played_at) + INTERVAL 1 HOUR AS event_timestamp,
    count(*) AS track_plays_last_1h,
    count(*) FILTER (skipped) AS track_skips_last_1h,
    count(*) FILTER (is_new) AS plays_added,
    CASE WHEN bool_and(is_new) THEN 'insert' ELSE 'update' END AS change_kind
FROM (
    SELECT track_id, event_timestamp AS played_at, skipped, false AS is_new FROM utc_plays
    UNION ALL
    SELECT track_id, event_timestamp, skipped, true FROM live_plays ANTI JOIN plays USING (event_id)
)
GROUP BY 1, 2
HAVING bool_or(is_new)
