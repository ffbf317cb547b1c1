"""Simple baseline forecasters for benchmarking trained models."""
