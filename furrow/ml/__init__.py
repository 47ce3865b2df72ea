"""Spark ML pipeline stages for feature encoding, training and model selection."""
