"""Readers: input tables, landed raw JSON trees, gold Parquet, the stats API."""
