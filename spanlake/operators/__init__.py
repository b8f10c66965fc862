"""Reusable DataFrame operators: per-key picks, ranks, as-of lookups, intervals, sequences."""
