"""Runnable jobs of (spark, folder) over the landed tables, each with its DuckDB statement where one exists."""
