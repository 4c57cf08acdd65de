"""Fluebook: Spark jobs for an emissions-trading warehouse and its analytics."""

__version__ = "0.1.0"
