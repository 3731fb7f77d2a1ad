-- Each timed play once per view, with the view's key and TTL and the key's newest row time so far.
-- uses: utc_plays
-- uses: view_rows
SELECT l.*, r.event_timestamp AS row_time
FROM (
    SELECT
        event_timestamp AS label_time,
        unnest(['user_stats', 'track_stats', 'track_realtime']) AS view_name,
        unnest([user_id, track_id, track_id]) AS entity_id,
        unnest([INTERVAL 2 DAY, INTERVAL 2 DAY, INTERVAL 2 HOUR]) AS ttl
    FROM utc_plays
    WHERE event_timestamp IS NOT NULL
) l
ASOF LEFT JOIN view_rows r
    ON l.view_name = r.view_name AND l.entity_id = r.entity_id AND label_time >= r.event_timestamp
