-- uses: served_and_expected
SELECT
    date_trunc('hour', probe_time) + INTERVAL 1 HOUR AS hour_end,
    feature,
    count(*) AS n_rows,
    count(*) FILTER (served IS DISTINCT FROM expected) AS n_different,
    n_different / n_rows AS different_share
FROM served_and_expected
GROUP BY hour_end, feature
