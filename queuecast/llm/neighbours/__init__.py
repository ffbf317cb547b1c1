"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012)."""
