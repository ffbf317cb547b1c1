"""Features, supervised examples and their chronological splits."""
