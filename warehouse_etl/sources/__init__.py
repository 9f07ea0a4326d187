"""Readers and loaders: landed Parquet tables, JSON Lines and delimited text files."""
