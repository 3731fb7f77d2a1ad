-- uses: view_labels
WITH stored AS (
    SELECT view_name, entity_id, event_timestamp, feature, x
    FROM (
        SELECT view_name, entity_id, event_timestamp,
            COLUMNS(* EXCLUDE (view_name, entity_id, event_timestamp))::DOUBLE
        FROM view_rows
    ) UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (view_name, entity_id, event_timestamp))))
),
latest AS (SELECT view_name, entity_id, max(event_timestamp) AS latest_time FROM view_rows GROUP BY ALL),
wanted AS (
    SELECT *, unnest(CASE view_name
        WHEN 'user_stats' THEN ['user_skip_rate_7d', 'user_plays_7d', 'user_avg_play_ms']
        WHEN 'track_stats' THEN ['track_lifetime_plays', 'track_lifetime_skip_rate', 'genre', 'tempo']
        ELSE ['track_plays_last_1h', 'track_skips_last_1h']
    END) AS feature, CASE WHEN row_time >= label_time - ttl THEN row_time END AS correct_time
    FROM view_labels LEFT JOIN latest USING (view_name, entity_id)
)
SELECT
    w.feature,
    count(*) AS n_labels,
    count(*) FILTER (latest_time > label_time) AS n_future,
    count(*) FILTER (c.x IS DISTINCT FROM l.x) AS n_changed,
    avg(abs(c.x - l.x)) AS mean_abs_diff
FROM wanted w
LEFT JOIN stored c
    ON c.feature = w.feature AND c.entity_id = w.entity_id AND c.event_timestamp = correct_time
LEFT JOIN stored l
    ON l.feature = w.feature AND l.entity_id = w.entity_id AND l.event_timestamp = latest_time
GROUP BY w.feature
