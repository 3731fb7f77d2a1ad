SELECT * EXCLUDE (features), unnest(features) FROM served_features
