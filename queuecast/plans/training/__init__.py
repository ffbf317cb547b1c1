"""Tuning, training and evaluating boosted-tree models."""
