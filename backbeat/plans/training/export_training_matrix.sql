-- uses: training_examples as featured
-- uses: with_vectors
SELECT event_id, label::INTEGER AS label, vector AS feature_vector FROM with_vectors
