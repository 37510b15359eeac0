"""Streaming plans, each of which runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.anomaly.store import ModelStore
from aerowake.jobs.cold_start import cold_start
from aerowake.operators.codec import decode_messages
from aerowake.operators.snapshots import VECTOR_ID_COLUMNS
from aerowake.plans.inputs import (
    read_clean_stream,
    read_message_stream,
    create_scratch_outputs,
)
from aerowake.schemas import FLIGHT_FIELDS
from aerowake.sources.tables import stream_table, get_table_path
from aerowake.sources.topics import FolderTopic
from aerowake.streaming import live_tables, monitor, watches
from aerowake.streaming.ingest import PUBLISHED_SCHEMA, start_publisher
from aerowake.streaming.runner import await_queries
from aerowake.workspace import create_scratch_dir


def run_flight_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's four queries concurrently and count the rows each one wrote."""
    outputs = create_scratch_outputs(spark)
    model = ModelStore(spark, data_dir).current()
    monitor.run_monitor(read_message_stream(spark, data_dir), model, outputs)
    return monitor.compute_output_totals(outputs)


def stream_cleaned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's cleaned output: every message that contains a valid record."""
    outputs = create_scratch_outputs(spark)
    await_queries(monitor.start_cleaned(read_clean_stream(spark, data_dir), outputs))
    return monitor.read_cleaned(outputs)


def stream_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's running count, mean speed and mean altitude per country."""
    outputs = create_scratch_outputs(spark)
    await_queries(monitor.start_countries(read_clean_stream(spark, data_dir), outputs))
    return monitor.read_countries(outputs)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's flight count and mean vertical rate per finalized two-minute window."""
    outputs = create_scratch_outputs(spark)
    await_queries(monitor.start_windows(read_clean_stream(spark, data_dir), outputs))
    return monitor.read_windows(outputs)


def stream_scored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitor's scored records with both anomaly flags; empty if there is no model."""
    outputs = create_scratch_outputs(spark)
    if model := ModelStore(spark, data_dir).current():
        await_queries(
            monitor.start_scored(read_clean_stream(spark, data_dir), outputs, model)
        )
    return monitor.read_scored(outputs)


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the API responses as messages and return the records a subscriber would decode."""
    outputs = create_scratch_outputs(spark)
    topic = FolderTopic(outputs.path("topic"), PUBLISHED_SCHEMA)
    await_queries(
        start_publisher(stream_table(spark, data_dir, "api_snapshots"), topic, outputs)
    )
    messages = outputs.read_parquet("topic", PUBLISHED_SCHEMA)
    return decode_messages(messages).select(*VECTOR_ID_COLUMNS, *FLIGHT_FIELDS)


def snapshots_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cold start: train on the API responses, publish them and score the resulting stream."""
    snapshots_path = get_table_path(data_dir, "api_snapshots")
    return cold_start(spark, snapshots_path, create_scratch_dir(spark, "cold-start"))


def stream_aircraft_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of latest position, record count and rule alerts per aircraft."""
    outputs = create_scratch_outputs(spark)
    await_queries(
        live_tables.start_aircraft_status(read_clean_stream(spark, data_dir), outputs)
    )
    return live_tables.read_aircraft_status(outputs)


def stream_country_aircraft_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of approximate distinct aircraft counts per country."""
    outputs = create_scratch_outputs(spark)
    await_queries(
        live_tables.start_aircraft_estimates(
            read_clean_stream(spark, data_dir), outputs
        )
    )
    return live_tables.read_aircraft_estimates(outputs)


def stream_sliding_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule alert rates per country over ten-minute windows sliding every two minutes."""
    return _run_watch(spark, data_dir, watches.ALERT_RATES)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit rule alerts, suppressing repeats for the same aircraft and rule for five minutes."""
    return _run_watch(spark, data_dir, watches.RULE_ALERTS)


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate position reports, dropping resent messages and unchanged positions."""
    return _run_watch(spark, data_dir, watches.DISTINCT_REPORTS)


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each airborne aircraft's last report before a gap of more than five minutes."""
    return _run_watch(spark, data_dir, watches.LOST_CONTACTS)


def stream_recent_alert_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the map points whose callsign violated a rule in the preceding ten minutes."""
    return _run_watch(spark, data_dir, watches.ALERT_MARKS)


def _run_watch(
    spark: SparkSession, data_dir: str, watch: watches.TransformJob
) -> DataFrame:
    outputs = create_scratch_outputs(spark)
    await_queries(watch.start(read_clean_stream(spark, data_dir), outputs))
    return watch.read(outputs)
