"""Profiling statistics for the source data and features."""
