"""Training, persistence, scoring and evaluation of binary classifiers."""
