"""Readers and writers for extract files, layouts, Parquet tables and the warehouse."""
