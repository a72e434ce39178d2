"""Data sources and sinks: CSV feed files, Parquet books, table stores and scratch space."""
