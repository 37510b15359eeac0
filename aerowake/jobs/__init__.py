"""Batch jobs that write tables. They take DataFrames and paths, and are safe to rerun."""
