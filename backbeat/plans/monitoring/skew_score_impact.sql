-- uses: served_and_offline_vectors as variants
-- uses: each_vector as model_inputs
-- uses: tree_leaves
SELECT
    request_id, user_id, track_id, request_ts_epoch,
    s.probability AS p_served, o.probability AS p_offline
FROM variants
JOIN tree_leaves s ON s.vector = served_vector
JOIN tree_leaves o ON o.vector = offline_vector
