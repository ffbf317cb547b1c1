"""Boosted regression trees with squared loss: one model per series, or one pooled over all of them."""
