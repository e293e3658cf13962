"""Models that are fitted on training data and applied to unseen data."""
