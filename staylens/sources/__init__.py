"""Readers and writers: Parquet tables, delimited text, GeoJSON geometry, work folders."""
