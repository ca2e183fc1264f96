"""Data sources and sinks: CSV exports, Parquet tables and shared scratch space."""
