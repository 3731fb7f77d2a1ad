-- uses: outage_vectors as model_inputs
-- uses: tree_leaves
SELECT
    lost_view,
    count(*) AS n_examples,
    avg(-ln(CASE WHEN label THEN down.probability ELSE 1 - down.probability END)) AS log_loss,
    avg(abs(down.probability - up.probability)) AS mean_abs_shift
FROM model_inputs i
JOIN tree_leaves down ON down.vector = i.vector
JOIN tree_leaves up ON up.vector = whole_vector
GROUP BY lost_view
