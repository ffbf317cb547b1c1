"""Ingestion and validation of feeds and uploaded files."""
