"""Readers and writers for CSV deliveries, the Parquet warehouse, its catalog entries and JDBC."""
