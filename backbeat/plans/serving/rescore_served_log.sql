-- The model file holds the same trees as model_trees, but adds them up in single precision.
-- uses: served_columns as featured
-- uses: with_vectors as model_inputs
-- uses: tree_leaves
SELECT request_id, user_id, track_id, request_ts_epoch, i.p_skip AS logged_p_skip, probability AS p_skip
FROM model_inputs i JOIN tree_leaves USING (vector)
