"""Data sources: Parquet tables, CSV exports, landed files and relational databases."""
