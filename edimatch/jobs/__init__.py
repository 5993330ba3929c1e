"""Runnable jobs taking ``(spark, tables_dir)`` and returning a DataFrame."""
