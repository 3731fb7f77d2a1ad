-- uses: served_and_expected
SELECT
    feature,
    count(*) AS n_rows,
    count(*) FILTER (served <> expected) AS n_mismatch,
    count(*) FILTER ((served IS NULL) <> (expected IS NULL)) AS n_null_mismatch,
    avg(abs(served - expected)) AS mean_abs_diff
FROM served_and_expected
GROUP BY feature
