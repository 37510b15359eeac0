"""DataFrame helpers shared by the corpus operators."""

from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerowake.sources.folders import Folder
from aerowake.sources.tables import read_parquet, get_table_path
from aerowake.workspace import materialize, create_scratch_dir

ROWS_PER_BUCKET = 250_000
_MIN_BUCKET_BITS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, distributed across all cores even if it has a single row group."""
    path = get_table_path(data_dir, name)
    return read_parquet(
        spark, path, spark.read.parquet(path).schema.toDDL(), spread=True
    )


def row_as_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid column name collisions."""
    return F.struct("*").alias("document")


def utf8(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    named_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *named_metrics)), observation.get


def aggregate_for_skewed_join(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, for joining back to rows that may be skewed on that key.

    The key is emitted as an aggregate, which forces the join to reshuffle both sides. Adaptive
    query execution only splits skewed partitions for such joins.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.first(key).alias(key), *aggregates).drop("_group")


def hash_range_bucket(hash_col: Column, row_count: int) -> Column:
    """Bucket a 64-bit hash into ordered ranges, each small enough for one task to sort."""
    bits = max(_MIN_BUCKET_BITS, (row_count // ROWS_PER_BUCKET).bit_length())
    return F.shiftright(hash_col, 64 - bits)


class ScratchStorage:
    """Temporary Parquet tables in a new folder on shared storage, deleted on context exit.

    Unlike a checkpoint, these tables are compressed and support column pruning.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = Folder(spark, create_scratch_dir(spark, purpose))
        self._names: list[str] = []

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/{name}"
        df.write.parquet(path, compression="zstd")
        self._names.append(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        for name in self._names:
            self._folder.remove_entry(name)
