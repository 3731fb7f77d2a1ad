-- The model file holds the same trees as model_trees, but adds them up in single precision.
-- uses: looked_up_requests as featured
-- uses: with_vectors as model_inputs
-- uses: tree_leaves
SELECT i.* EXCLUDE (user_time, track_time, realtime_time, raw_vector, vector), probability AS p_skip
FROM model_inputs i JOIN tree_leaves USING (vector)
WHERE user_id IS NOT NULL AND track_id IS NOT NULL
