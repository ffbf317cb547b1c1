"""Table-backed experiment tracking for runs, parameters, metrics and saved models."""
