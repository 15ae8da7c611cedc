"""Data sources and sinks: CSV files, the feeds, and the warehouse of Parquet tables."""
