-- uses: view_labels
SELECT
    view_name,
    ttl_hours,
    count(*) AS n_labels,
    count(*) FILTER (age <= ttl_hours * 3600) AS n_matched,
    avg(age) FILTER (age <= ttl_hours * 3600) AS mean_age_seconds
FROM (
    SELECT
        view_name, (epoch_us(label_time) - epoch_us(row_time)) / 1e6 AS age,
        unnest([1, 2, 6, 24, 48, 168]) AS ttl_hours
    FROM view_labels
)
GROUP BY ALL
