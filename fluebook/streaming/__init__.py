"""Structured Streaming jobs that update warehouse tables incrementally as rows arrive."""
