-- Every midnight from the first to the last date of `events`, and how many days it is past the first.
SELECT snapshot, date_diff('day', first_day, snapshot) AS days_in
FROM (
    SELECT first_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS snapshot
    FROM (
        SELECT
            min(event_timestamp)::DATE::TIMESTAMP AS first_day,
            max(event_timestamp)::DATE::TIMESTAMP AS last_day
        FROM events
    )
)
