"""Readers for the input tables, the daily feeds and semicolon-separated files."""
