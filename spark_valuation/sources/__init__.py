"""Readers and writers: Parquet tables, CSV exports and reports, and GeoJSON boundaries."""
