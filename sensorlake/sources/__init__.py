"""Readers: Parquet tables, text, CSV, JSON, LIBSVM, day folders and message topics."""
