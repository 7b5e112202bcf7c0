"""Training, tuning and evaluating fraud classifiers."""
