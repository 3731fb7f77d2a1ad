"""Training set generation, model training and experiments."""
