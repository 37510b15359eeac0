"""Ingestion of flight records from API responses and landing directories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerowake.operators.cleaning import clean_messages
from aerowake.operators.codec import encode_messages
from aerowake.operators.snapshots import VECTOR_ID_COLUMNS, flatten_states
from aerowake.schemas import FLIGHT_FIELDS
from aerowake.session import session_defaults
from aerowake.sources.files import get_small_file_config, stream_lines
from aerowake.sources.topics import Topic
from aerowake.streaming.monitor import start_cleaned
from aerowake.streaming.runner import (
    DISABLE_NO_DATA_BATCHES_CONF,
    Outputs,
    await_queries,
)
from aerowake.streaming.thinning import deduplicate_locally

PUBLISHED_SCHEMA = "message_id bigint, snapshot_id bigint, state_no int, appended_at timestamp, payload binary"


def start_publisher(
    snapshots: DataFrame, topic: Topic, outputs: Outputs
) -> StreamingQuery:
    """Publish one message per state vector from a stream of API responses.

    Responses are deduplicated, so each is published once no matter how late or how often it is
    delivered. The state holds one snapshot ID per poll. Failed and empty polls are skipped.
    """
    deduplicated_df = deduplicate_locally(snapshots, ["snapshot_id"]).dropDuplicates(
        ["snapshot_id"]
    )
    flights = flatten_states(deduplicated_df).select(
        F.xxhash64(*VECTOR_ID_COLUMNS).alias("message_id"),
        *VECTOR_ID_COLUMNS,
        F.col("fetched_at").alias("appended_at"),
        *FLIGHT_FIELDS,
    )
    return outputs.start(
        "publisher", topic.sink(encode_messages(flights)), DISABLE_NO_DATA_BATCHES_CONF
    )


def run_file_ingest(
    root: str, outputs: Outputs, files_per_batch: int | None = None
) -> None:
    """Clean the records of each new data file under ``root`` and append them to the cleaned output.

    Lines are validated individually, so valid lines in a corrupt file are still ingested.
    """
    with session_defaults(outputs.spark, get_small_file_config(outputs.spark)):
        lines = stream_lines(outputs.spark, root, files_per_batch)
        await_queries(start_cleaned(clean_messages(lines), outputs))
