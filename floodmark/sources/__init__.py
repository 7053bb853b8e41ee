"""Readers for text files, Parquet tables and message topics, all with explicit schemas."""
