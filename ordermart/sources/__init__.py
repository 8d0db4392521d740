"""Readers and writers: Parquet tables, CSV extracts, JDBC and the warehouse layout."""
