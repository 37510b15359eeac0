"""Dashboard panels computed from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.anomaly.scoring import with_flags
from aerowake.anomaly.store import ModelStore
from aerowake.functions.rules import violates_any_rule
from aerowake.jobs import dashboard
from aerowake.jobs.archive import write_trend
from aerowake.operators import maps, panels
from aerowake.operators.alerts import count_flags_by_key
from aerowake.operators.explorer import search_flights_batch
from aerowake.plans.inputs import read_clean_archive, read_scored_archive
from aerowake.sources.tables import read_table
from aerowake.workspace import materialize, create_scratch_dir

_RECENCY_ORDER = ("received_at", "state_id")


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs at each logged refresh and their deltas within the session."""
    refreshes = read_table(spark, data_dir, "dashboard_refreshes")
    return panels.compute_headline_history(
        refreshes, read_scored_archive(spark, data_dir)
    )


def anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two 20-row feeds with severities: the latest records and the latest flagged records.

    Records older than the 20th most recent rule violation can't appear in either, so aren't scored.
    """
    flights = read_clean_archive(spark, data_dir)
    violation_times = flights.filter(violates_any_rule()).select(
        F.unix_micros("received_at").alias("at")
    )
    latest_violations = violation_times.orderBy(F.desc("at")).take(
        panels.FEED_ROW_LIMIT
    )
    if len(latest_violations) == panels.FEED_ROW_LIMIT:
        flights = flights.filter(
            F.col("received_at") >= F.timestamp_micros(F.lit(latest_violations[-1].at))
        )
    scored = with_flags(flights, ModelStore(spark, data_dir).current())
    scored = materialize(scored.select(*_RECENCY_ORDER, *panels.FEED_COLUMNS))
    latest_feed = panels.build_anomaly_feed(scored, _RECENCY_ORDER).withColumn(
        "feed", F.lit("all")
    )
    flagged_feed = panels.build_anomaly_feed(scored, _RECENCY_ORDER, only_flagged=True)
    return latest_feed.union(flagged_feed.withColumn("feed", F.lit("flagged"))).select(
        "feed", "place", "state_id", *panels.FEED_COLUMNS, "received_at", "severity"
    )


def explore_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest matching records for each logged country search."""
    searches = read_table(spark, data_dir, "dashboard_refreshes")
    return search_flights_batch(
        read_clean_archive(spark, data_dir), searches, _RECENCY_ORDER
    )


def traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write window aggregates for all history, including late records, and read the trend panel."""
    path = f"{create_scratch_dir(spark, 'trend')}/windows"
    write_trend(read_clean_archive(spark, data_dir), path)
    return dashboard.read_trend(spark, path)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record as a map point, red if its callsign has ever been flagged."""
    flag_counts = count_flags_by_key(read_scored_archive(spark, data_dir))
    return maps.build_map_points(
        read_clean_archive(spark, data_dir), flag_counts, "state_id"
    )


def map_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and rule alerts into map cells of 1, 4 and 16 degrees."""
    return maps.build_density_grid(read_clean_archive(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted stratified sample for plotting that preserves sparse areas and alerts."""
    return maps.stratified_sample(read_clean_archive(spark, data_dir), "state_id")
