-- The rows of `variants` once for each of their vectors.
SELECT unnest(vectors) AS vector FROM variants
