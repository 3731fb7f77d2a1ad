-- uses: training_examples as featured
-- uses: with_vectors as model_inputs
-- uses: tree_leaves
SELECT
    n_trees,
    count(*) AS n_examples,
    avg(-ln(CASE WHEN label THEN p ELSE 1 - p END)) AS log_loss,
    avg(p) AS mean_p_skip
FROM (
    SELECT label, n_trees, 1 / (1 + exp(-list_sum(leaves[:n_trees]))) AS p
    FROM (
        SELECT label, leaves, unnest(range(10, len(leaves) + 1, 10))::INTEGER AS n_trees
        FROM model_inputs JOIN tree_leaves USING (vector)
    )
)
GROUP BY n_trees
