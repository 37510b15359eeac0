"""Detect pairs of aircraft that were close in both position and time.

Reports are binned in a grid over earth-centred position, time and altitude. A report near the
upper edge of its cell is replicated to the next one, so two close reports always share a cell.
Pairs are deduplicated by keeping the only shared cell where no axis has both reports replicated.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.geo import earth_centred, great_circle_m
from aerowake.functions.validity import is_airborne, has_valid_coordinates
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize

_FIX_COLUMNS = ("icao24", "position_time", "baro_altitude", "latitude", "longitude")

# Grid cell size, as a multiple of the search distance along each axis.
_CELL_SIZE_MULTIPLIER = 5

# Approximate number of position fixes per block in a cell's self-join.
FIXES_PER_BLOCK = 1000


def close_approaches(
    flights: DataFrame,
    seconds: int = 5,
    height_m: float = 150,
    distance_m: float = 2000,
) -> DataFrame:
    """Return one row per pair of airborne aircraft within the time, height and distance limits.

    Duplicate reports are collapsed before the join, but still count towards ``close_pairs``.
    """
    # A chord is shorter than its arc; the extra metre absorbs rounding at a cell's edge.
    search_distances = dict.fromkeys("xyz", distance_m + 1)
    search_distances |= {"position_time": seconds + 0.5, "baro_altitude": height_m + 1}

    reports = flights.filter(
        F.col("position_time").isNotNull() & is_airborne() & has_valid_coordinates()
    )

    def is_within_limit(name: str, limit: float) -> Column:
        return F.abs(F.col(f"{name}_a") - F.col(f"{name}_b")) <= limit

    pair_keys = ("icao24_a", "icao24_b")
    coordinates = map(F.col, ("latitude_a", "longitude_a", "latitude_b", "longitude_b"))
    return (
        _pair_fixes_by_cell(materialize(_assign_grid_cells(reports, search_distances)))
        .filter(F.col("spills_a").bitwiseAND(F.col("spills_b")) == 0)
        .filter(
            is_within_limit("position_time", seconds)
            & is_within_limit("baro_altitude", height_m)
        )
        .withColumn("distance_m", great_circle_m(*coordinates))
        .filter(F.col("distance_m") <= distance_m)
        .groupBy(
            F.least(*pair_keys).alias(pair_keys[0]),
            F.greatest(*pair_keys).alias(pair_keys[1]),
        )
        .agg(
            F.sum(F.col("copies_a") * F.col("copies_b")).alias("close_pairs"),
            F.min(F.least("position_time_a", "position_time_b")).alias("first_time"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def _assign_grid_cells(
    reports: DataFrame, search_distances: Mapping[str, float]
) -> DataFrame:
    """Return one row per distinct fix and ``cell``; ``spills`` is a bitmask of replicated axes."""
    fixes = (
        reports.groupBy(*_FIX_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumns(earth_centred())
    )
    index_columns, replication_mask = [], F.lit(0)
    for axis, distance in search_distances.items():
        first, last = (
            F.floor((F.col(axis) + offset) / (distance * _CELL_SIZE_MULTIPLIER))
            for offset in (0, distance)
        )
        step_column = f"{axis}_step"
        index_column = f"{axis}_index"
        fixes = fixes.select(
            "*", F.posexplode(F.sequence(first, last)).alias(step_column, index_column)
        )
        index_columns.append(index_column)
        replication_mask = replication_mask * 2 + F.col(step_column)
    return fixes.select(
        F.xxhash64(*index_columns).alias("cell"),
        replication_mask.alias("spills"),
        "copies",
        *_FIX_COLUMNS,
    )


def _pair_fixes_by_cell(fixes: DataFrame) -> DataFrame:
    """Self-join fixes by cell, returning each unordered pair from different aircraft once per cell.

    To limit skew, each cell is hashed into blocks and each block pair gets its own join key. The
    cell's most frequent ``icao24`` has dedicated blocks, which are never joined to each other.
    """
    cell_stats = (
        fixes.groupBy("cell", "icao24")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by(F.xxhash64("icao24"), "count").alias("busiest"),
            F.ceil(F.max("count") / FIXES_PER_BLOCK).alias("own_blocks"),
            F.ceil((F.sum("count") - F.max("count")) / FIXES_PER_BLOCK).alias(
                "mixed_blocks"
            ),
        )
        .filter("mixed_blocks > 0")
    )
    hot_blocks = F.col("own_blocks")
    mixed_blocks = F.col("mixed_blocks")
    fix_hash = F.xxhash64(*_FIX_COLUMNS)
    is_hot_key = F.xxhash64("icao24") == F.col("busiest")
    block = F.when(is_hot_key, mixed_blocks + F.pmod(fix_hash, hot_blocks)).otherwise(
        F.pmod(fix_hash, mixed_blocks)
    )
    blocks_to_join = F.sequence(
        F.lit(0),
        F.when(is_hot_key, mixed_blocks).otherwise(mixed_blocks + hot_blocks) - 1,
    )
    salted_fixes = lookup_join(fixes, cell_stats, ["cell"], "inner").select(
        *fixes.columns, block.alias("block"), F.explode(blocks_to_join).alias("other")
    )
    join_keys = ["cell", "low", "high"]
    # Join cost is quadratic in input size, so AQE must not coalesce these partitions.
    num_partitions = int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(suffix: str, low_column: str, high_column: str) -> DataFrame:
        suffixed = (
            F.col(name).alias(f"{name}_{suffix}")
            for name in fixes.columns
            if name != "cell"
        )
        rows = salted_fixes.select(
            "cell",
            F.col(low_column).alias("low"),
            F.col(high_column).alias("high"),
            *suffixed,
        )
        return rows.filter("low <= high").repartition(num_partitions, *join_keys)

    pairs = (
        build_join_side("a", "block", "other")
        .hint("merge")
        .join(build_join_side("b", "other", "block"), join_keys)
    )
    return pairs.filter("icao24_a < icao24_b OR (low < high AND icao24_a > icao24_b)")
