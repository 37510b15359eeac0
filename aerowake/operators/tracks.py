"""Per-aircraft track analysis: flight legs, implausible position jumps and latest positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.functions.geo import great_circle_m
from aerowake.functions.periods import HOUR, MINUTE, period_number
from aerowake.functions.rules import MAX_VELOCITY, violates_any_rule
from aerowake.functions.validity import has_valid_coordinates
from aerowake.operators.ordering import (
    get_latest_per_key,
    sessionize,
    with_previous_row,
)

POSITION_COLUMNS = (
    "callsign",
    "position_time",
    "latitude",
    "longitude",
    "baro_altitude",
)


def sessionize_flight_legs(
    flights: DataFrame, gap_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Return one row per flight leg, splitting an aircraft's records at gaps over ``gap_seconds``."""
    callsign_by_time = F.when(
        F.col("callsign") != "", F.struct("position_time", "state_id", "callsign")
    )
    aggregations = {
        "callsign": (F.max, callsign_by_time),
        "records": (F.sum, F.lit(1)),
        "max_altitude": (F.max, F.col("baro_altitude")),
        "rule_flagged": (F.sum, violates_any_rule().cast("int")),
    }
    legs = sessionize(
        _drop_null_position_times(flights),
        ["icao24"],
        "position_time",
        gap_seconds,
        aggregations,
    )
    return legs.withColumn("callsign", F.col("callsign.callsign"))


def find_position_jumps(
    flights: DataFrame, max_speed: float = MAX_VELOCITY
) -> DataFrame:
    """Find consecutive position fixes of an aircraft whose implied speed exceeds ``max_speed``.

    Records are first deduplicated to one fix per aircraft and second, which limits the sort to
    3,600 rows per aircraft and hourly bucket.
    """
    coord_columns = ["latitude", "longitude"]
    valid_positions = _drop_null_position_times(flights).filter(has_valid_coordinates())
    fixes = valid_positions.groupBy("icao24", "position_time").agg(
        *(
            F.max_by(name, "state_id").alias(name)
            for name in ("state_id", *coord_columns)
        )
    )
    hour_bucket = period_number(F.col("position_time"), HOUR)
    with_previous = with_previous_row(
        fixes, ["icao24"], ["position_time"], hour_bucket, ["state_id", *coord_columns]
    )
    previous = F.col("previous")
    distance = great_circle_m(
        *(previous[name] for name in coord_columns), *map(F.col, coord_columns)
    )
    return (
        with_previous.select(
            "state_id",
            previous["state_id"].alias("previous_state_id"),
            "icao24",
            F.try_subtract("position_time", previous["position_time"]).alias(
                "gap_seconds"
            ),
            distance.alias("distance_m"),
        )
        .withColumn("implied_speed", F.col("distance_m") / F.col("gap_seconds"))
        .filter(F.col("implied_speed") > max_speed)
    )


def get_latest_positions(flights: DataFrame, id_column: str) -> DataFrame:
    """Return each aircraft's latest timestamped report, breaking ties by highest ``id_column``."""
    reports = _drop_null_position_times(flights).select(
        "icao24", *POSITION_COLUMNS, "velocity", id_column
    )
    return get_latest_per_key(reports, ["icao24"], ["position_time", id_column]).drop(
        id_column
    )


def detect_position_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or newer ``incoming`` positions, with ``outcome`` set to inserted or updated."""
    existing_time = F.col("known_time")
    last_seen = existing.select("icao24", F.col("position_time").alias("known_time"))
    return (
        incoming.join(last_seen, "icao24", "left")
        .filter(existing_time.isNull() | (F.col("position_time") > existing_time))
        .withColumn(
            "outcome", F.when(existing_time.isNull(), "inserted").otherwise("updated")
        )
        .drop("known_time")
    )


def compute_aircraft_status(flights: DataFrame) -> DataFrame:
    """Return each aircraft's latest position and record counts, regardless of arrival order."""
    value_columns = [name for name in POSITION_COLUMNS if name != "position_time"]
    status = flights.groupBy("icao24").agg(
        F.max(F.struct("position_time", "message_id", *value_columns)).alias("newest"),
        F.count("*").alias("records"),
        F.count_if(violates_any_rule()).alias("rule_flagged"),
    )
    latest_columns = (f"newest.{name}" for name in POSITION_COLUMNS)
    return status.select("icao24", *latest_columns, "records", "rule_flagged")


def _drop_null_position_times(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("position_time").isNotNull())
