"""Near-duplicate removal using SimHash fingerprints, vantage-point tree search and connected components."""
