"""Readers for feeds and landed files, and table storage as versioned Parquet snapshots."""
