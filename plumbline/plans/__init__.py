"""Batch jobs by subject area. Each takes `(spark, source_dir)` and returns a DataFrame."""
