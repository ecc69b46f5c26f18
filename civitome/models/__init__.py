"""Models for imputing missing city metrics and predicting ratings."""
