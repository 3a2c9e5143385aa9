"""Reading and writing tables: Parquet tables, CSV exports, views."""
