"""Predefined reports and jobs that run against a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write output use a new
scratch directory; to keep the output, call the underlying job with your own path.
"""
