-- The leaf that each distinct vector of `model_inputs` reaches in each tree, found node by node.
WITH RECURSIVE
nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees
),
vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS vector_id, vector FROM (SELECT DISTINCT vector FROM model_inputs)
),
walk AS (
    SELECT vector_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM vectors
    UNION ALL
    SELECT vector_id, tree_id, CASE
        WHEN vector[feature + 1] IS NULL THEN missing_node
        WHEN vector[feature + 1] < threshold THEN yes_node
        ELSE no_node
    END
    FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (vector_id)
    WHERE leaf IS NULL
),
reached AS (
    SELECT vector_id, list(leaf::DOUBLE ORDER BY tree_id) AS leaves
    FROM walk JOIN nodes USING (tree_id, node)
    WHERE leaf IS NOT NULL
    GROUP BY vector_id
)
SELECT vector, leaves, list_sum(leaves) AS margin, 1 / (1 + exp(-margin)) AS probability
FROM vectors JOIN reached USING (vector_id)
