"""Readers and writers for Parquet exports, versioned tables, text files and JDBC."""
