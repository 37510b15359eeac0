"""Infer airfields from ground reports and find the nearest airfield to each position.

To avoid a cross join of positions and airfields, the globe is divided into tiles. Each tile that
contains a position gets a candidate list of airfields that could be nearest to some point in it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.geo import (
    EARTH_RADIUS_M,
    earth_centred,
    great_circle_m,
    map_cell,
)
from aerowake.functions.validity import has_valid_coordinates
from aerowake.operators.joins import lookup_join
from aerowake.workspace import materialize

AIRFIELD_CELL_DEGREES = 1 / 16

# This size yields about 260,000 tiles globally, which bounds the data collected and sent to tasks.
_TILE_DEGREES = 0.5
_TILE_DIAGONAL_M = math.sqrt(2) * math.radians(_TILE_DEGREES) * EARTH_RADIUS_M + 1
_TILES_PER_CHUNK = 256
_TILE_KEYS = ["cell_y", "cell_x"]


def find_airfields(flights: DataFrame) -> DataFrame:
    """Return the mean ground position of each map cell with two or more aircraft on the ground."""
    return (
        _normalize_positions(flights)
        .filter("on_ground")
        .withColumns(map_cell(AIRFIELD_CELL_DEGREES))
        .groupBy(F.col("cell_y").alias("field_y"), F.col("cell_x").alias("field_x"))
        .agg(
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
            (F.min("icao24") != F.max("icao24")).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )


def with_nearest_airfield(flights: DataFrame, airfields: DataFrame) -> DataFrame:
    """Add the nearest airfield's ``field_y``, ``field_x`` and ``distance_m`` to each flight.

    Flights with invalid coordinates are dropped. There is no distance limit. Ties go to the
    southernmost, then the westernmost cell. All three columns are null if there are no airfields.
    """
    tiled = _normalize_positions(flights).withColumns(map_cell(_TILE_DEGREES))

    def build_distance_struct(airfield: Column) -> Column:
        coordinates = (
            F.col("latitude"),
            F.col("longitude"),
            airfield.latitude,
            airfield.longitude,
        )
        cell_cols = (airfield[name].alias(name) for name in ("field_y", "field_x"))
        return F.struct(great_circle_m(*coordinates).alias("distance_m"), *cell_cols)

    return (
        lookup_join(
            tiled,
            _find_candidate_airfields(tiled.select(*_TILE_KEYS).distinct(), airfields),
            _TILE_KEYS,
        )
        .withColumn(
            "nearest", F.array_min(F.transform("fields", build_distance_struct))
        )
        .select(
            *flights.columns, "nearest.field_y", "nearest.field_x", "nearest.distance_m"
        )
    )


def _normalize_positions(flights: DataFrame) -> DataFrame:
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    return flights.filter(has_valid_coordinates()).withColumn("longitude", longitude)


def _find_candidate_airfields(tiles: DataFrame, airfields: DataFrame) -> DataFrame:
    """Collect each tile's candidate airfields into ``fields``.

    A candidate is at most one tile diagonal farther from the tile centre than the nearest airfield.
    """
    midpoints = {"latitude": F.col("cell_y") + 0.5, "longitude": F.col("cell_x") + 0.5}
    tile_centres = tiles.withColumns(
        {name: midpoint * _TILE_DEGREES for name, midpoint in midpoints.items()}
    )
    centres_table = (
        tile_centres.withColumns(earth_centred()).select(*_TILE_KEYS, *"xyz").toArrow()
    )

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for airfield_batch in filter(len, batches):
            for tile_batch in centres_table.to_batches(_TILES_PER_CHUNK):
                tile_xyz, airfield_xyz = (
                    np.column_stack([batch[axis] for axis in "xyz"])
                    for batch in (tile_batch, airfield_batch)
                )
                chord = np.sqrt(
                    np.maximum(2 * (EARTH_RADIUS_M**2 - tile_xyz @ airfield_xyz.T), 0)
                )
                tile_idx, airfield_idx = np.nonzero(
                    chord <= chord.min(axis=1)[:, None] + _TILE_DIAGONAL_M
                )
                candidate_cols = {
                    "field": airfield_batch["field"].take(airfield_idx),
                    "chord": chord[tile_idx, airfield_idx],
                }
                yield pa.record_batch(
                    {name: tile_batch[name].take(tile_idx) for name in _TILE_KEYS}
                    | candidate_cols
                )

    airfield_points = airfields.withColumn("field", F.struct("*")).withColumns(
        earth_centred()
    )
    schema = (
        f"cell_y int, cell_x int, field {airfields.schema.simpleString()}, chord double"
    )
    candidates = materialize(
        airfield_points.select("field", *"xyz").mapInArrow(generate_candidates, schema)
    )
    return (
        lookup_join(
            candidates,
            candidates.groupBy(*_TILE_KEYS).agg(F.min("chord").alias("least")),
            _TILE_KEYS,
        )
        .filter(F.col("chord") <= F.col("least") + _TILE_DIAGONAL_M)
        .groupBy(*_TILE_KEYS)
        .agg(F.collect_list("field").alias("fields"))
    )
