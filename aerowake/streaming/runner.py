"""Sinks, triggers and progress monitoring for streaming queries."""

import logging
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerowake.functions.periods import BATCH_SECONDS
from aerowake.session import get_deployment_defaults, session_defaults
from aerowake.sources.folders import Folder
from aerowake.sources.json_folders import HOUR_COLUMN, WRITE_OPTIONS
from aerowake.sources.versioned import VersionedTable

# For jobs that emit rows immediately: state eviction can wait for the next batch with data.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

# On a mounted disk a plain rename is atomic, and far cheaper than Hadoop's emulation of one.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_POLL_SECONDS = 1

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """A directory of named outputs, with their checkpoints under ``_checkpoints``.

    ``live`` jobs trigger every ``batch_seconds`` until stopped. Other jobs process the available
    data and terminate. Both resume from their checkpoints when restarted on the same directory.
    """

    spark: SparkSession
    folder: str
    live: bool = False
    batch_seconds: int = BATCH_SECONDS

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(
        self,
        name: str,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start ``writer`` as the output ``name``. Existing session config overrides ``settings``."""
        defaults = {**get_deployment_defaults(self.spark), **(settings or {})}
        if Folder(self.spark, self.folder).is_mounted():
            defaults |= _CHECKPOINT_FILE_MANAGER_CONF

        if self.live:
            writer = writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        with session_defaults(self.spark, defaults):
            return writer.start(
                queryName=f"{name}-{zlib.crc32(self.folder.encode()):08x}",
                checkpointLocation=self.path(f"_checkpoints/{name}"),
            )

    def append_json(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append each row exactly once to a JSON sink, partitioned by the hour column if present."""
        writer = df.writeStream.format("json").options(
            path=self.path(name), **WRITE_OPTIONS
        )
        if HOUR_COLUMN in df.columns:
            writer = writer.partitionBy(HOUR_COLUMN)
        return self.start(name, writer)

    def append_parquet(
        self, name: str, df: DataFrame, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Append each row exactly once to a Parquet sink."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        return self.start(name, writer, settings)

    def read_parquet(self, name: str, schema: str) -> DataFrame:
        """Read the rows that ``append_parquet`` has committed so far."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def keep_table(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        table: VersionedTable,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, batch_id)`` for each batch not yet committed to ``table``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.version:
                write_batch(batch_df, batch_id)
            else:
                # A replayed batch must still be computed, or its state wouldn't be saved.
                batch_df.write.format("noop").mode("append").save()

        return self.start(
            name, df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )


# Starts one output query on a stream of cleaned records.
Job = Callable[[DataFrame, Outputs], StreamingQuery]


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries, logging per-batch metrics. If one fails, stop the rest and raise."""
    last_logged_ids = {query.id: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(_POLL_SECONDS):
                    active_queries.remove(query)
                if _log.isEnabledFor(logging.INFO):
                    last_logged_ids[query.id] = _log_progress(
                        query, last_logged_ids[query.id]
                    )
    finally:
        for query in active_queries:
            query.stop()


def _log_progress(query: StreamingQuery, last_logged_id: int) -> int:
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            metrics = {"read": progress.numInputRows}
            for metrics_row in progress.observedMetrics.values():
                metrics |= metrics_row.asDict()
            _log.info("%s batch %d: %s", query.name, progress.batchId, metrics)
            last_logged_id = progress.batchId
    return last_logged_id
