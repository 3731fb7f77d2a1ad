-- uses: served_and_expected
WITH observed AS MATERIALIZED (
    SELECT feature, served, probe_time::DATE AS request_date, request_date < DATE '2024-06-09' AS is_baseline
    FROM served_and_expected
),
cuts AS (
    SELECT feature, coalesce(list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]), [])
        AS points
    FROM (
        SELECT feature, list(served ORDER BY served) FILTER (is_baseline AND served IS NOT NULL) AS sorted
        FROM observed
        GROUP BY feature
    )
),
binned AS MATERIALIZED (
    SELECT
        feature, request_date, is_baseline, len(points) + 2 AS n_bins,
        CASE WHEN served IS NULL THEN -1 ELSE len([cut FOR cut IN points IF cut < served]) END AS bin
    FROM observed JOIN cuts USING (feature)
),
shares AS (
    SELECT
        feature, request_date, n_rows,
        (
            SELECT (count(*) FILTER (b.bin = d.bin) + 0.5::DOUBLE) / (count(*) + 0.5 * d.n_bins)
            FROM binned b WHERE b.feature = d.feature AND b.request_date = d.request_date
        ) AS day_share,
        (
            SELECT (count(*) FILTER (b.bin = d.bin) + 0.5::DOUBLE) / (count(*) + 0.5 * d.n_bins)
            FROM binned b WHERE b.feature = d.feature AND is_baseline
        ) AS baseline_share
    FROM (
        SELECT feature, request_date, n_bins, count(*) AS n_rows, unnest(range(-1, n_bins - 1)) AS bin
        FROM binned
        WHERE NOT is_baseline
        GROUP BY feature, request_date, n_bins
    ) d
)
SELECT
    feature, request_date, n_rows,
    sum((day_share - baseline_share) * ln(day_share / baseline_share)) AS psi
FROM shares
GROUP BY ALL
