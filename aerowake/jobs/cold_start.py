"""End-to-end bootstrap pipeline: train an initial model on API responses and score the records."""

from pyspark.sql import DataFrame, SparkSession

from aerowake.anomaly.store import ModelStore
from aerowake.anomaly.training import mark_samples, train, select_training_samples
from aerowake.operators.cleaning import clean_messages
from aerowake.operators.snapshots import VECTOR_ID_COLUMNS, flatten_states
from aerowake.schemas import SCORED_SCHEMA, SNAPSHOTS_SCHEMA
from aerowake.session import run_concurrently
from aerowake.sources.tables import read_parquet, stream_parquet
from aerowake.sources.topics import FolderTopic
from aerowake.sources.versioned import VersionedTable
from aerowake.streaming import monitor
from aerowake.streaming.ingest import PUBLISHED_SCHEMA, start_publisher
from aerowake.streaming.runner import Outputs, await_queries

_ID_SCHEMA = "snapshot_id bigint, state_no int"
_PREDICTION_COLUMNS = ("anomaly_score", "is_anomaly", "rule_based_anomaly")


def cold_start(spark: SparkSession, responses_path: str, output_dir: str) -> DataFrame:
    """Train on the API responses at ``responses_path``, publish them, and score the stream.

    Returns all records scored so far, with ``in_training`` marking the training samples. Rerunning
    with the same ``output_dir`` reuses the existing model and processes only new responses.
    """
    outputs = Outputs(spark, output_dir)
    store = ModelStore(spark, outputs.path("models"))
    topic = FolderTopic(outputs.path("topic"), PUBLISHED_SCHEMA)
    samples_table = VersionedTable(spark, outputs.path("training_samples"), _ID_SCHEMA)

    def ensure_model() -> None:
        if store.is_empty():
            records = flatten_states(
                read_parquet(spark, responses_path, SNAPSHOTS_SCHEMA, spread=True)
            )
            training_result = train(select_training_samples(records, VECTOR_ID_COLUMNS))
            samples_table.replace(training_result.samples.select(*VECTOR_ID_COLUMNS))
            store.save(training_result.model)

    def publish() -> None:
        await_queries(
            start_publisher(
                stream_parquet(spark, responses_path, SNAPSHOTS_SCHEMA), topic, outputs
            )
        )

    run_concurrently(spark, ensure_model, publish)
    flights = clean_messages(topic.subscribe(spark))
    await_queries(
        monitor.start_scored(flights, outputs, store.required(), VECTOR_ID_COLUMNS)
    )

    scored_df = monitor.read_scored(outputs, f"{_ID_SCHEMA}, {SCORED_SCHEMA}")
    result_df = mark_samples(scored_df, samples_table.read(), VECTOR_ID_COLUMNS)
    return result_df.select(
        *VECTOR_ID_COLUMNS, "icao24", "in_training", *_PREDICTION_COLUMNS
    )
