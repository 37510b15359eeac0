"""Data quality checks and missing-value handling for flight records."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerowake.schemas import FEATURES


def has_values(*columns: Column | str) -> Column:
    """Check that no column is null or NaN. Unlike ``dropna``, this supports Parquet pushdown."""
    return reduce(
        operator.and_, (F.isnotnull(column) & ~F.isnan(column) for column in columns)
    )


def nan_as_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(column), F.col(column))


def fill_with_zero(column: str) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_as_null(column), F.lit(0.0))


def is_complete() -> Column:
    """Check that the record has an ICAO address, coordinates and an altitude."""
    return F.col("icao24").isNotNull() & has_values(
        "latitude", "longitude", "baro_altitude"
    )


def is_plausible() -> Column:
    """Check that the altitude is positive or the velocity is non-negative or NaN.

    NaN is checked explicitly because Parquet min/max statistics exclude it.
    """
    return (F.col("baro_altitude") > 0) | (F.col("velocity") >= 0) | F.isnan("velocity")


def is_airborne() -> Column:
    """Check that ``on_ground`` is false. Null does not count as airborne."""
    return F.col("on_ground").eqNullSafe(False)


def is_trainable(get_field: Callable[[str], Column] = F.col) -> Column:
    """Check that the aircraft is airborne and all model features are present and valid.

    ``get_field`` resolves a field by name, for records whose fields aren't top-level columns.
    """
    in_range = (get_field("baro_altitude") > 0) & (get_field("velocity") >= 0)
    return (
        get_field("on_ground").eqNullSafe(False)
        & has_values(*map(get_field, FEATURES))
        & in_range
    )


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def rejection_reason() -> Column:
    """Return the reason a decoded message is rejected during cleaning, or null if it is valid."""
    return (
        F.when(~F.col("parsed"), "unparsable")
        .when(F.col("icao24").isNull(), "no_address")
        .when(~has_values("latitude", "longitude"), "no_position")
        .when(~has_values("baro_altitude"), "no_altitude")
        .when(~is_plausible().eqNullSafe(True), "implausible")
    )
