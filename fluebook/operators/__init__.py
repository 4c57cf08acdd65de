"""Reusable DataFrame operations: validation, deduplication, time series, ranking and proximity."""
