"""Data sources and sinks: CSV feeds, raw Parquet tables, warehouses and databases."""
