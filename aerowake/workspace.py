"""Materialization of intermediate results on shared storage, where they survive executor loss."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aerowake.session import is_local
from aerowake.sources.folders import Folder

SMALL_TABLE_BYTES_KEY = "spark.aerowake.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 << 20

_WORD_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/aerowake-{uuid.uuid4().hex}"
        Folder(spark, checkpoint_dir).create_temporary()
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that lasts until the application exits."""
    scratch_dir = Folder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that may be broadcast or processed by a single task."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_KEY, str(DEFAULT_SMALL_TABLE_BYTES)))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        return self.size <= get_small_table_bytes(self.frame.sparkSession)

    def select(self, *columns: str) -> "Measured":
        """Select ``columns``, keeping the original size as an upper bound."""
        return Measured(self.frame.select(*columns), self.rows, self.size)

    def filter(self, condition: Column) -> "Measured":
        """Filter rows, keeping the original row count and size as upper bounds."""
        return Measured(self.frame.filter(condition), self.rows, self.size)


def materialize_with_size(df: DataFrame) -> Measured:
    """Materialize ``df``, computing its row count and estimated size in the same pass."""
    row_bytes = F.lit(
        sum(_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema)
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
        )
    )
    metrics = observation.get
    return Measured(materialized_df, metrics["rows"], metrics["size"] or 0)


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size in bytes, as a plain int if its type alone determines the size."""
    if isinstance(data_type, (StringType, BinaryType)):
        return _WORD_BYTES + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return _WORD_BYTES + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return _WORD_BYTES
    element_bytes = F.aggregate(
        value, F.lit(0), lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
    )
    return _WORD_BYTES + F.zeroifnull(element_bytes)
