-- uses: training_examples
SELECT
    feature,
    count(*) AS n_rows,
    count(*) - count(x) AS n_null,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    stddev_pop(x) AS std_dev,
    nullif(corr(x, label), 'NaN') AS label_correlation
FROM (
    SELECT COLUMNS(* EXCLUDE (event_id, user_id, track_id, event_timestamp, request_ts_epoch))::DOUBLE
    FROM training_examples
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (label))))
GROUP BY feature
