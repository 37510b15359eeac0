"""Input readers and output setup shared by several plans."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.anomaly.scoring import with_flags
from aerowake.anomaly.store import ModelStore
from aerowake.operators.cleaning import clean_flights, clean_messages
from aerowake.sources.tables import read_table, stream_table
from aerowake.streaming.runner import Outputs
from aerowake.workspace import create_scratch_dir


def archive(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read all raw archived records."""
    return read_table(spark, data_dir, "flight_states", spread)


def read_clean_archive(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and clean the archived records."""
    return clean_flights(archive(spark, data_dir, spread))


def read_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned archive with the current model's score and the model and rule flags."""
    model = ModelStore(spark, data_dir).current()
    return with_flags(read_clean_archive(spark, data_dir, spread=True), model)


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log as a stream."""
    return stream_table(spark, data_dir, "flight_messages", spread=True)


def read_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log as a stream of cleaned records."""
    return clean_messages(read_message_stream(spark, data_dir))


def create_scratch_outputs(spark: SparkSession) -> Outputs:
    """Create a scratch output location for streaming jobs that process available data and stop."""
    return Outputs(spark, create_scratch_dir(spark, "stream"))
