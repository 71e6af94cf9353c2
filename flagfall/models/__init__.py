"""Models trained on trip data: thresholds, patterns, predictions and outlier scores."""
