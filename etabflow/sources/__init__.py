"""Readers and writers: Parquet, spreadsheet CSV, label files, GeoJSON."""
