"""Readers: stored Parquet tables, JSON feed files and their validation, CSV seed files, mock data."""
