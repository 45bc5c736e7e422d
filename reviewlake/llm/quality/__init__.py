"""Text quality filtering with a trained classifier and with rules that have a guaranteed error rate."""
