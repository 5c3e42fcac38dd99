"""Models trained on the data lake, each with its evaluation metrics."""
