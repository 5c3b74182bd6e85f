"""Runnable jobs: each takes (spark, base_dir) of input tables and returns a DataFrame."""
