"""Export readers for typed Parquet tables, CSV directories and archived CSV directories."""
