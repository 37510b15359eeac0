"""Approximate distinct aircraft counts with bounded memory.

A theta sketch keeps the smallest hashes of a set. Its estimate depends only on the distinct
values, so duplicates, batching and row order do not affect it. Small sets are counted exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 hashes: at most 128 KiB per sketch, for a standard error of 0.8%.
_LOG_ENTRIES = 14


def aircraft_sketch() -> Column:
    """Aggregate ``icao24`` into a sketch, hashing first because sketches ignore empty strings."""
    return F.theta_sketch_agg(F.xxhash64("icao24"), _LOG_ENTRIES)


def merge_sketches(sketch_column: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return F.theta_union_agg(sketch_column, _LOG_ENTRIES)
