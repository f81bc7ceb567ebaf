"""Spark ML models trained on the pipeline's customer and item tables."""
