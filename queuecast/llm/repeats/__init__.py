"""Deduplication of long byte substrings using suffix arrays and longest previous factor (LPF) arrays."""
