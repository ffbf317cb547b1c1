"""Reusable DataFrame transformations. `keys` names the columns that identify a series."""
