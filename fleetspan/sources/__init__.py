"""Readers and writers: trace text, profile CSV, totals TSV, Parquet tables and sorted shards."""
