"""Ingestion plans that move records between messages, files and tables, and check for data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.jobs import archive as jobs
from aerowake.operators import codec, landing, quality
from aerowake.operators.cleaning import clean_messages, trim_names
from aerowake.operators.snapshots import compute_poll_turnover
from aerowake.plans.inputs import archive, read_clean_archive
from aerowake.schemas import FLIGHT_FIELDS, MESSAGES_SCHEMA
from aerowake.sources.tables import read_table
from aerowake.sources.topics import FolderTopic
from aerowake.workspace import create_scratch_dir


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each logged message into a typed record; an invalid field doesn't affect the others."""
    messages = read_table(spark, data_dir, "flight_messages", spread=True)
    return codec.decode_messages(messages).select(
        "message_id", "parsed", *FLIGHT_FIELDS
    )


def replay_archive_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic and return each record's message payload as a string."""
    topic = FolderTopic(create_scratch_dir(spark, "replay"))
    jobs.replay(archive(spark, data_dir, spread=True), topic)
    published = spark.read.schema(MESSAGES_SCHEMA).parquet(topic.path)
    return published.select(
        F.col("message_id").alias("state_id"), F.col("payload").cast("string")
    )


def backfill_cleaned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date-partitioned table from the archive, using the streaming cleaning rules."""
    return jobs.backfill(
        archive(spark, data_dir, spread=True), create_scratch_dir(spark, "backfill")
    )


def merge_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the message log into the archive's positions and return the latest per aircraft."""
    path = create_scratch_dir(spark, "positions")
    jobs.seed_positions(read_clean_archive(spark, data_dir), "state_id", path)
    incoming = clean_messages(
        read_table(spark, data_dir, "flight_messages", spread=True)
    )
    return jobs.merge_positions(incoming, "message_id", path)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by cleaning and return their partition, offset and reason."""
    messages = read_table(spark, data_dir, "flight_messages", spread=True)
    quarantined = jobs.quarantine(messages, create_scratch_dir(spark, "quarantine"))
    return quarantined.select("message_id", "topic_partition", "log_offset", "reason")


def read_recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from the five most recent data files in each landing folder."""
    return landing.parse_recent_files(read_table(spark, data_dir, "landing_files"))


def folder_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing folder's last write time, to detect stalled feeds."""
    return landing.compute_folder_freshness(
        read_table(spark, data_dir, "landing_files")
    )


def compact_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing files into one table and return each file's load status."""
    files = read_table(spark, data_dir, "landing_files", spread=True)
    return jobs.compact_files(files, create_scratch_dir(spark, "compacted"))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API poll's outcome and aircraft turnover since the previous ``ok`` poll."""
    return compute_poll_turnover(
        read_table(spark, data_dir, "api_snapshots", spread=True)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's missing offset ranges, which a consumer skips silently."""
    return quality.find_offset_gaps(read_table(spark, data_dir, "flight_messages"))


def late_record_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived records the window job would drop under each of six watermark delays."""
    return quality.count_dropped_late_records(read_clean_archive(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and ranges of model features per country, before any filtering."""
    return quality.profile_features(trim_names(archive(spark, data_dir)))
