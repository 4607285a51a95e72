"""Relational building blocks. They take column names, so they work on any table."""
