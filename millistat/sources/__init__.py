"""Readers and writers: parquet tables, CSV logs, synthetic load and versioned tables."""
