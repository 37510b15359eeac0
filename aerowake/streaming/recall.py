"""Cross-batch deduplication and alert matching over unbounded history.

Streaming state would need a watermark to stay bounded, and a watermark drops records that are late
by transponder event time. Instead, history is stored in tables partitioned by event hour, and each
batch is joined to the partitions it overlaps.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.functions.periods import MINUTE, period_number
from aerowake.functions.rules import violates_any_rule
from aerowake.operators.joins import lookup_join
from aerowake.schemas import column_names
from aerowake.sources.hourly import HourlyTable, hour_partition, collect_distinct_hours
from aerowake.workspace import materialize, materialize_with_size

REPORT_SCHEMA = (
    "icao24 string, position_time bigint, latitude double, longitude double, message_id bigint, "
    "baro_altitude double, velocity double"
)
MARK_SCHEMA = "message_id bigint, callsign string, position_time bigint, latitude double, longitude double"

_COVERAGE_SCHEMA = "callsign string, minute bigint, seconds bigint"


def add_distinct_reports(flights: DataFrame, reports: HourlyTable) -> None:
    """Insert the batch's position reports that are not already in ``reports``."""
    position_time = F.col("position_time")
    timestamped_df = flights.filter(position_time.isNotNull())
    incoming_df = materialize(
        timestamped_df.select(
            *column_names(REPORT_SCHEMA), hour_partition(position_time)
        )
    )
    reports.add_missing(
        incoming_df,
        ["icao24", "position_time", "latitude", "longitude"],
        collect_distinct_hours(incoming_df),
    )


def add_alert_marks(
    flights: DataFrame, marks: HourlyTable, span: int = 10 * MINUTE
) -> None:
    """Store each point whose callsign violated a rule at that time or up to ``span`` seconds before.

    Points and alerts may arrive in any order. Two auxiliary tables track the seconds covered by
    alerts and the points not yet matched to an alert. Alerts are aggregated into one bitmask of
    seconds per callsign and minute, so each point joins to at most one row.
    """
    coverage_table = replace(
        marks, path=f"{marks.path}_covered", schema=_COVERAGE_SCHEMA
    )
    pending_table = replace(marks, path=f"{marks.path}_waiting")
    position_time = F.col("position_time")
    output_columns = column_names(MARK_SCHEMA)
    valid_df = flights.filter(position_time.isNotNull() & (F.col("callsign") != ""))
    points = materialize(
        valid_df.select(*output_columns, violates_any_rule().alias("alerts"))
    )

    new_coverage_df = materialize(
        _build_coverage_bitmasks(points.filter("alerts"), span)
    )
    coverage_table.append(new_coverage_df)
    points = _with_time_buckets(
        points.select(*output_columns), period_number(position_time, MINUTE)
    )
    covered_hours = collect_distinct_hours(new_coverage_df)
    hours = {*covered_hours, *collect_distinct_hours(points)}
    bitmasks = materialize_with_size(
        _merge_coverage_bitmasks(coverage_table.read(hours))
    )

    def filter_by_coverage(df: DataFrame, covered: bool) -> DataFrame:
        coverage_bit = F.getbit(
            F.zeroifnull("seconds"), F.pmod(position_time, MINUTE).cast("int")
        )
        joined_df = lookup_join(df, bitmasks, ["callsign", "minute"])
        return joined_df.filter(coverage_bit == int(covered)).select(
            *output_columns, "hour"
        )

    pending_df = _with_time_buckets(
        pending_table.read(covered_hours), period_number(position_time, MINUTE)
    )
    marks.add_missing(
        filter_by_coverage(points.union(pending_df), covered=True),
        ["message_id"],
        hours,
    )
    pending_table.append(filter_by_coverage(points, covered=False))


def _build_coverage_bitmasks(alerts: DataFrame, span: int) -> DataFrame:
    """Build a bitmask per callsign and minute of the seconds up to ``span`` seconds after an alert."""
    position_time = F.col("position_time")
    minute_offset = F.col("step")
    start_second = F.pmod(position_time, MINUTE).cast("int")

    def build_mask_below(end_second: Column) -> Column:
        num_bits = F.least(
            F.greatest(end_second - minute_offset * MINUTE, F.lit(0)), F.lit(MINUTE)
        ).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), num_bits) - 1

    minute_offsets = F.sequence(F.lit(0), period_number(start_second + span, MINUTE))
    alert_masks_df = alerts.withColumn("step", F.explode(minute_offsets)).select(
        "callsign",
        (period_number(position_time, MINUTE) + minute_offset).alias("minute"),
        (
            build_mask_below(start_second + span + 1) - build_mask_below(start_second)
        ).alias("seconds"),
    )
    return _with_time_buckets(_merge_coverage_bitmasks(alert_masks_df), F.col("minute"))


def _merge_coverage_bitmasks(coverage_df: DataFrame) -> DataFrame:
    return coverage_df.groupBy("callsign", "minute").agg(
        F.bit_or("seconds").alias("seconds")
    )


def _with_time_buckets(df: DataFrame, minute: Column) -> DataFrame:
    hour = hour_partition(F.try_multiply(minute, F.lit(MINUTE)))
    return df.withColumns({"minute": minute, "hour": hour})
