"""Data sources and sinks: JSON feeds, archived deliveries and Parquet tables."""
