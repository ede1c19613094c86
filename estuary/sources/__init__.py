"""Readers and writers for delimited text, Parquet, event logs and object stores."""
