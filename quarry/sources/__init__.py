"""Readers and writers: Parquet tables, text folders, LibSVM, numeric CSV and bitmap files."""
