-- Each example once per outage, with that view's part of the vector set to 0.
-- uses: training_examples as featured
-- uses: with_vectors
SELECT
    label, lost_view, whole_vector,
    [CASE WHEN i IN lost THEN 0::FLOAT ELSE whole_vector[i] END FOR i IN range(1, 12)] AS vector
FROM (
    SELECT
        label, vector AS whole_vector,
        unnest(['none', 'user_stats', 'track_stats', 'track_realtime']) AS lost_view,
        unnest([[], [1, 2, 3], [4, 5, 6, 7], [8, 9]]) AS lost
    FROM with_vectors
)
