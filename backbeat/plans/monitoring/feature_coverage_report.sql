-- uses: view_labels
SELECT
    label_time::DATE AS label_date,
    view_name,
    count(*) AS n_labels,
    count(*) FILTER (row_time >= label_time - ttl) AS n_matched,
    count(*) FILTER (row_time < label_time - ttl) AS n_expired,
    count(*) FILTER (row_time IS NULL AND known) AS n_not_yet,
    count(*) FILTER (known IS NULL) AS n_unknown
FROM view_labels
LEFT JOIN (SELECT DISTINCT view_name, entity_id, true AS known FROM view_rows)
    USING (view_name, entity_id)
GROUP BY ALL
