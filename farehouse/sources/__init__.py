"""Readers and writers for CSV deliveries, the warehouse's Parquet tables and SQL databases."""
