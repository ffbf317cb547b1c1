"""One boosted model for all series, with the column sampling and L1/L2 regularization that MLlib's trees lack.

Uses standard greedy boosting on binned features. Every split and leaf is computed from residual sums and row
counts over all training rows, and the model is independent of row order and partitioning.
"""
