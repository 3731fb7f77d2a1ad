-- uses: served_columns as featured
-- uses: with_vectors
SELECT *, (11 - list_count(raw_vector))::INTEGER AS n_missing, [vector, raw_vector] AS vectors
FROM with_vectors
WHERE n_missing > 0
