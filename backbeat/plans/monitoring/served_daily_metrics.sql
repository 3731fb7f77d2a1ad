-- uses: served_outcome_join
WITH outcomes AS MATERIALIZED (
    SELECT make_timestamp(request_ts_epoch * 1000000)::DATE AS request_date, p_skip, label
    FROM served_outcome_join
),
pairs AS (
    SELECT request_date, avg((sign(skip.p_skip - kept.p_skip) + 1) / 2) AS auc
    FROM outcomes skip JOIN outcomes kept USING (request_date)
    WHERE skip.label AND NOT kept.label
    GROUP BY request_date
)
SELECT
    request_date,
    count(*) AS n_served,
    count(label) AS n_labelled,
    avg(label::INTEGER) AS skip_rate,
    avg(p_skip) FILTER (label IS NOT NULL) AS mean_p_skip,
    avg(-ln(least(greatest(CASE WHEN label THEN p_skip ELSE 1 - p_skip END, 0.000001), 0.999999)))
        FILTER (label IS NOT NULL) AS log_loss,
    any_value(auc) AS auc
FROM outcomes LEFT JOIN pairs USING (request_date)
GROUP BY request_date
