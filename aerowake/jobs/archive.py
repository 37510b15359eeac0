"""Jobs that maintain stored flight history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.functions.periods import event_time, utc_date
from aerowake.functions.validity import nan_as_null
from aerowake.operators import landing
from aerowake.operators.cleaning import (
    clean_flights,
    get_rejected_messages,
    with_processing_time,
)
from aerowake.operators.codec import encode_messages
from aerowake.operators.joins import lookup_join
from aerowake.operators.tracks import get_latest_positions, detect_position_changes
from aerowake.operators.traffic import compute_window_stats
from aerowake.schemas import FLIGHT_FIELDS
from aerowake.sources.json_folders import write_json
from aerowake.sources.topics import Topic
from aerowake.sources.versioned import VersionedTable, replace_table
from aerowake.workspace import materialize, materialize_with_size

POSITIONS_SCHEMA = (
    "icao24 string, callsign string, position_time bigint, latitude double, longitude double, "
    "baro_altitude double, velocity double, outcome string"
)

_log = logging.getLogger(__name__)


def backfill(states: DataFrame, path: str) -> DataFrame:
    """Write cleaned archive records to a table partitioned by ``received_date`` and return it.

    Uses dynamic partition overwrite, so only the dates being written are replaced.
    """
    cleaned_df = with_processing_time(
        clean_flights(states).select(
            "state_id",
            *FLIGHT_FIELDS,
            event_time().alias("event_time"),
            utc_date("received_at").alias("received_date"),
        )
    )
    writer = cleaned_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("received_date").parquet(path)
    return (
        states.sparkSession.read.schema(cleaned_df.schema)
        .parquet(path)
        .select(*cleaned_df.columns)
    )


def replay(states: DataFrame, topic: Topic) -> None:
    """Publish raw archived records so that the streaming jobs can reprocess them."""
    renamed_df = states.withColumnsRenamed(
        {"state_id": "message_id", "received_at": "appended_at"}
    )
    topic.publish(encode_messages(renamed_df))


def write_trend(flights: DataFrame, path: str) -> None:
    """Write window statistics for cleaned ``flights`` to a new JSON folder, including late data."""
    normalized_df = flights.withColumn("vertical_rate", nan_as_null("vertical_rate"))
    write_json(compute_window_stats(normalized_df), path)


def seed_positions(flights: DataFrame, id_column: str, path: str) -> None:
    """Create the latest-positions table from cleaned ``flights`` if it does not exist."""
    positions = get_latest_positions(flights, id_column).withColumn(
        "outcome", F.lit("kept")
    )
    _position_table(flights, path).replace(positions, version=0)


def merge_positions(flights: DataFrame, id_column: str, path: str) -> DataFrame:
    """Upsert cleaned ``flights`` that are newer than the stored positions and return the table."""
    table = _position_table(flights, path)
    table.upsert(
        detect_position_changes(table.read(), get_latest_positions(flights, id_column))
    )
    return table.read()


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Store rejected messages with their raw payloads and log the count per rejection reason."""
    rejected_df = replace_table(get_rejected_messages(messages), path)
    _log.info("quarantined: %s", dict(rejected_df.groupBy("reason").count().collect()))
    return rejected_df


def compact_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Compact small files into the ``records`` table and return the ``files`` status table.

    Files are deduplicated by content and only the first copy is parsed. Sources are not modified.
    """
    fingerprints = materialize(landing.fingerprints(files))
    unique_files = materialize_with_size(landing.deduplicate_files(fingerprints))
    files_to_parse = lookup_join(
        files, unique_files.select("file_id"), ["file_id"], "semi", skewed=False
    )
    records = replace_table(
        landing.parse_valid_files(files_to_parse), f"{output_dir}/records", ["folder"]
    )
    statuses = landing.classify_files(fingerprints, unique_files.frame, records)
    return replace_table(statuses, f"{output_dir}/files")


def _position_table(flights: DataFrame, path: str) -> VersionedTable:
    return VersionedTable(flights.sparkSession, path, POSITIONS_SCHEMA, keys=["icao24"])
