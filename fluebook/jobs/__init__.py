"""Batch jobs that write to a warehouse: loads, builds, merges and the full refresh."""
