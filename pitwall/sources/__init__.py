"""Readers: raw dataset files, the raw-zone listing, Parquet views, relational queries."""
