"""Monitoring reports for the feature stores, training-serving skew and the deployed model."""
