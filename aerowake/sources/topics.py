"""Topics of unkeyed flight messages, backed by Kafka or by a Parquet directory that emulates it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerowake.schemas import MESSAGES_SCHEMA
from aerowake.sources.folders import Folder
from aerowake.sources.tables import stream_parquet
from aerowake.sources.versioned import VersionedTable

_KAFKA_SCHEME = "kafka://"
_SPARK_METADATA_DIR = "_spark_metadata"

# A Kafka message ID packs the partition number into this many low bits, below the offset.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. Columns other than ``payload`` are preserved, like message headers.

    Subscribers start at the earliest message unless a ``bookmark`` path is set. In that case the
    first subscription saves each partition's latest offset there and starts just after it.

    Batch and streaming writes can't be mixed: readers only see files in the sink's metadata log.
    """

    path: str
    schema: str = MESSAGES_SCHEMA
    files_per_batch: int | None = None
    bookmark: str | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.create()
        messages = stream_parquet(spark, self.path, self.schema, self.files_per_batch)
        if self.bookmark is None:
            return messages
        same_partition = F.col("topic_partition").eqNullSafe(F.col("noted_partition"))
        joined = messages.join(self._noted_places(spark), same_partition, "left")
        is_new = F.col("newest").isNull() | (_message_order_key() > F.col("newest"))
        return joined.filter(is_new).select(*messages.columns)

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        if Folder(messages.sparkSession, f"{self.path}/{_SPARK_METADATA_DIR}").exists():
            raise ValueError(
                f"{self.path} is written by a stream and cannot take a batch"
            )
        messages.write.mode("append").parquet(self.path)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes messages with exactly-once semantics."""
        spark = messages.sparkSession
        is_resumed = Folder(spark, f"{self.path}/{_SPARK_METADATA_DIR}").exists()
        if not is_resumed and Folder(spark, self.path).names():
            raise ValueError(f"{self.path} holds batches and cannot take a stream")
        return messages.writeStream.format("parquet").option("path", self.path)

    def _noted_places(self, spark: SparkSession) -> DataFrame:
        backlog = spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        by_partition = backlog.groupBy(
            F.col("topic_partition").alias("noted_partition")
        )
        offsets = VersionedTable(spark, self.bookmark)
        offsets.replace(
            by_partition.agg(F.max(_message_order_key()).alias("newest")), version=0
        )
        return offsets.read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` connector on the classpath.

    New subscribers start at the latest offsets by default and don't fail on data loss.
    ``messages_per_batch`` splits a backlog across multiple micro-batches.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None

    @property
    def read_options(self) -> dict[str, str]:
        limit = self.messages_per_batch
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        } | ({"maxOffsetsPerTrigger": str(limit)} if limit else {})

    @property
    def write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, using all cores regardless of the topic's partition count."""
        reader = spark.readStream.format("kafka").options(**self.read_options)
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer. A batch may be published twice after a crash."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options)
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    location: str,
    bookmark: str | None = None,
    from_oldest: bool = False,
    batch_limit: int | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` otherwise.

    A new Kafka subscription starts at the latest offsets unless ``from_oldest`` is set. A folder
    subscription starts at the earliest message unless a ``bookmark`` path is given. ``batch_limit``
    caps the Kafka messages or files per micro-batch; the rest are deferred to later batches.
    """
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, files_per_batch=batch_limit, bookmark=bookmark)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {location}")
    return KafkaTopic(
        servers, name, "earliest" if from_oldest else "latest", batch_limit
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, unkeyed so they distribute evenly across partitions."""
    return messages.select(F.col("payload").alias("value"))


def _message_order_key() -> Column:
    """Return the sort key within a partition: offset, falling back to append time if it is null."""
    return F.struct("log_offset", "appended_at")
