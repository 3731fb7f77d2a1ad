-- Each row of `events` once for each of the 60 one-hour windows that hold it.
SELECT *, date_trunc('minute', event_timestamp) + to_minutes(unnest(range(1, 61))) AS window_end
FROM events
WHERE track_id IS NOT NULL AND event_timestamp IS NOT NULL
