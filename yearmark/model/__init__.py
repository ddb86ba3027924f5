"""Training, scoring, explanation and evaluation of the retention model."""
