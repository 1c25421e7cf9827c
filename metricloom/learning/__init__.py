"""Machine learning models trained on fleet metrics."""
