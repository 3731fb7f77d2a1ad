-- uses: incomplete_vectors as variants
-- uses: each_vector as model_inputs
-- uses: tree_leaves
SELECT
    request_id, user_id, track_id, request_ts_epoch, n_missing,
    filled.probability AS p_zero_filled, kept.probability AS p_missing_kept
FROM variants v
JOIN tree_leaves filled ON filled.vector IS NOT DISTINCT FROM v.vector
JOIN tree_leaves kept ON kept.vector IS NOT DISTINCT FROM raw_vector
