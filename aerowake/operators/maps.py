"""Map layer datasets: coloured points, density grids, stratified samples and alert hotspots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.geo import map_cell
from aerowake.functions.rules import violates_any_rule
from aerowake.functions.validity import has_valid_coordinates
from aerowake.operators.components import with_component_totals
from aerowake.operators.joins import lookup_join
from aerowake.operators.ordering import get_top_n_per_key
from aerowake.workspace import materialize

# RGB colours for flagged and normal points.
FLAGGED_COLOR = (220, 50, 50)
NORMAL_COLOR = (30, 130, 230)

POINT_COLUMNS = (
    "latitude",
    "longitude",
    "callsign",
    "origin_country",
    "baro_altitude",
    "velocity",
)

# Adjacency is symmetric, so only four of a cell's eight neighbour offsets are needed.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def build_map_points(
    flights: DataFrame, flag_counts: DataFrame, id_column: str, key: str = "callsign"
) -> DataFrame:
    """Return one coloured point per flight, red if its ``key`` appears in ``flag_counts``.

    ``flag_counts`` is the output of ``count_flags_by_key``.
    """
    points = flights.select(*dict.fromkeys([id_column, key, *POINT_COLUMNS]))
    is_anomaly = F.col("marked").isNotNull()
    return lookup_join(
        points, flag_counts.select(key, F.lit(True).alias("marked")), [key]
    ).select(
        id_column,
        *POINT_COLUMNS,
        is_anomaly.alias("is_anomaly"),
        *(
            F.when(is_anomaly, flagged_value)
            .otherwise(normal_value)
            .alias(f"color_{channel}")
            for channel, flagged_value, normal_value in zip(
                "rgb", FLAGGED_COLOR, NORMAL_COLOR
            )
        ),
    )


def build_density_grid(
    flights: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate traffic and rule alerts per map cell, for each cell size in whole degrees.

    Records are pre-aggregated by aircraft and one-degree cell before being exploded by cell size.
    """
    aircraft_cell_totals = (
        flights.filter(has_valid_coordinates())
        .withColumns(map_cell(1))
        .groupBy("cell_y", "cell_x", "icao24")
        .agg(
            F.count("*").alias("records"),
            F.count_if(violates_any_rule()).alias("rule_flagged"),
            F.sum("baro_altitude").alias("altitudes"),
        )
    )
    coarse_cell_cols = [
        F.floor(F.col(axis) / F.col("cell_degrees")).cast("int").alias(axis)
        for axis in ("cell_y", "cell_x")
    ]
    return (
        aircraft_cell_totals.withColumn(
            "cell_degrees", F.explode(F.lit(list(cell_sizes)))
        )
        .groupBy("cell_degrees", *coarse_cell_cols)
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("icao24").alias("aircraft"),
            F.sum("rule_flagged").alias("rule_flagged"),
            (F.sum("altitudes") / F.sum("records")).alias("avg_altitude"),
        )
    )


def stratified_sample(
    flights: DataFrame,
    id_column: str,
    per_stratum: int = 20,
    cell_degrees: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Sample up to ``per_stratum`` records per map cell and rule flag, weighted to preserve totals.

    Selecting the records with the smallest hashes makes the sample uniform and deterministic.
    """
    stratum_keys = ["cell_y", "cell_x", "rule_based_anomaly"]
    points = (
        flights.filter(has_valid_coordinates())
        .withColumns(
            {**map_cell(cell_degrees), "rule_based_anomaly": violates_any_rule()}
        )
        .select(id_column, *stratum_keys)
    )
    weight = F.greatest(F.count("*") / per_stratum, F.lit(1.0))
    weights = points.groupBy(*stratum_keys).agg(weight.alias("weight"))
    hash_order = [F.xxhash64(F.lit(seed), id_column), F.col(id_column)]
    sampled = get_top_n_per_key(points, stratum_keys, hash_order, per_stratum)
    return sampled.join(weights, stratum_keys).select(
        id_column, *stratum_keys, "weight"
    )


def find_alert_hotspots(
    flights: DataFrame, cells_per_degree: int = 4, min_alerts: int = 3
) -> DataFrame:
    """Cluster adjacent map cells that each have at least ``min_alerts`` rule alerts into hotspots.

    Cells are adjacent if they share a side or corner, including across the antimeridian.
    Each hotspot is identified by its minimum ``(cell_y, cell_x)``.
    """
    grid_width = 360 * cells_per_degree

    def get_cell_id(y_offset: int, x_offset: int) -> Column:
        row = (F.col("cell_y") + y_offset).cast("bigint")
        return row * grid_width + F.pmod(F.col("cell_x") + x_offset, F.lit(grid_width))

    longitude = F.col("longitude")
    alert_cells = materialize(
        flights.filter(has_valid_coordinates() & violates_any_rule())
        .withColumn("longitude", F.when(longitude == 180, -180.0).otherwise(longitude))
        .withColumns(map_cell(1 / cells_per_degree))
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("alerts"))
        .filter(F.col("alerts") >= min_alerts)
        .withColumn("node", get_cell_id(0, 0))
    )
    neighbours = F.array(*(get_cell_id(*offset) for offset in _FORWARD_NEIGHBOURS))
    edges = alert_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    ).join(alert_cells.select(F.col("node").alias("b")), "b", "semi")
    hotspots = with_component_totals(
        alert_cells,
        edges,
        F.min("cell_y").alias("spot_y"),
        F.min(F.struct("cell_y", "cell_x"))["cell_x"].alias("spot_x"),
        F.count("*").alias("spot_cells"),
        F.sum("alerts").alias("spot_alerts"),
    )
    return hotspots.drop("node", "component")
