"""Reusable DataFrame operators: survivors, duplicates, sampling and indexing."""
