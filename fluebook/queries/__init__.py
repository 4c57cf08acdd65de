"""Predefined queries that run each job and report against a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; see ``sources.dataset`` for the directory
layout. Queries that write use a temporary warehouse and read the result back, so the input
directory is never modified. All share a fixed run timestamp to keep results reproducible.
"""

from datetime import UTC, datetime

RUN_AT = datetime(2025, 4, 14, 6, tzinfo=UTC)
RUN_DATE = RUN_AT.date()
