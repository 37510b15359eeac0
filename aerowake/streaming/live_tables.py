"""Tables maintained incrementally from a stream of cleaned records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowake.functions.periods import WINDOW_SECONDS, period_start
from aerowake.operators.cleaning import filter_with_event_time
from aerowake.operators.tracks import compute_aircraft_status
from aerowake.operators.traffic import estimate_aircraft_by_country
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming.runner import Outputs

_STATUS = "aircraft_status"
_ESTIMATES = "aircraft_estimates"
_CORRECTIONS = "corrected_windows"


def start_aircraft_status(flights: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Upsert the position and counts of every aircraft seen in each batch."""
    table = _open_status_table(outputs)
    return outputs.keep_table(
        _STATUS, compute_aircraft_status(flights), "update", table, table.upsert
    )


def read_aircraft_status(outputs: Outputs) -> DataFrame:
    """Read the status table, with one row per aircraft seen so far."""
    return _open_status_table(outputs).read()


def start_aircraft_estimates(flights: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Overwrite the distinct aircraft estimates per country; the state is one sketch per country."""
    table = _open_estimate_table(outputs)
    estimates = estimate_aircraft_by_country(flights)
    return outputs.keep_table(_ESTIMATES, estimates, "complete", table, table.replace)


def read_aircraft_estimates(outputs: Outputs) -> DataFrame:
    """Read the aircraft estimates, with one row per country seen so far."""
    return _open_estimate_table(outputs).read()


def start_corrected_windows(flights: DataFrame, outputs: Outputs) -> StreamingQuery:
    """Maintain window aggregates without a watermark, so late records update their window.

    The table itself is the state. It stores unrounded running totals that each batch increments.
    """
    table = _open_window_table(outputs)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            filter_with_event_time(batch_df)
            .groupBy(period_start("event_time", WINDOW_SECONDS).alias("window_start"))
            .agg(
                F.count("*").alias("flight_count"),
                F.count("vertical_rate").alias("rates"),
                F.sum("vertical_rate").alias("rate_sum"),
                F.lit(1).alias("versions"),
            )
        )
        sum_exprs = (F.sum(name).alias(name) for name in batch_totals_df.columns[1:])
        merged_df = (
            batch_totals_df.withColumn("changed", F.lit(True))
            .unionByName(table.read(), allowMissingColumns=True)
            .groupBy("window_start")
            .agg(F.bool_or("changed").alias("changed"), *sum_exprs)
        )
        table.upsert(merged_df.filter("changed").drop("changed"), batch_id)

    input_df = flights.select("position_time", "vertical_rate")
    return outputs.keep_table(_CORRECTIONS, input_df, "append", table, upsert_batch)


def read_corrected_windows(outputs: Outputs) -> DataFrame:
    """Read each window's aggregates; ``versions`` counts how many times they were published."""
    return (
        _open_window_table(outputs)
        .read()
        .select(
            "window_start",
            F.timestamp_seconds(F.unix_seconds("window_start") + WINDOW_SECONDS).alias(
                "window_end"
            ),
            "flight_count",
            F.round(F.try_divide("rate_sum", "rates"), 2).alias("avg_vertical_rate"),
            F.col("versions").cast("int"),
        )
    )


JOBS = {
    _STATUS: start_aircraft_status,
    _ESTIMATES: start_aircraft_estimates,
    _CORRECTIONS: start_corrected_windows,
}


def _open_status_table(outputs: Outputs) -> VersionedTable:
    schema = (
        "icao24 string, callsign string, position_time bigint, latitude double, longitude double, "
        "baro_altitude double, records bigint, rule_flagged bigint"
    )
    return VersionedTable(outputs.spark, outputs.path(_STATUS), schema, keys=["icao24"])


def _open_estimate_table(outputs: Outputs) -> VersionedTable:
    schema = "origin_country string, records bigint, aircraft_estimate bigint"
    return VersionedTable(outputs.spark, outputs.path(_ESTIMATES), schema)


def _open_window_table(outputs: Outputs) -> VersionedTable:
    schema = (
        "window_start timestamp, flight_count bigint, rates bigint, rate_sum double, "
        "versions bigint"
    )
    return VersionedTable(
        outputs.spark, outputs.path(_CORRECTIONS), schema, keys=["window_start"]
    )
