"""Whole jobs: each function takes ``(spark, folder)`` and returns a DataFrame."""
