-- uses: candidate_pairs as featured
-- uses: with_vectors as model_inputs
-- uses: tree_leaves
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY margin, track_id)::INTEGER AS track_rank,
    track_id,
    probability AS p_skip
FROM model_inputs JOIN tree_leaves USING (vector)
QUALIFY track_rank <= 10
