"""Detect benchmark contamination in documents with shingles and SimHash windows, using only DataFrame functions."""
