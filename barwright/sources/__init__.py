"""Readers and writers for input directories, keyed Parquet tables, text files, SQL and databases."""
