"""Append-only Parquet tables, partitioned by hour so a batch reads only the partitions it needs.

Data is never overwritten. Writes are idempotent because they insert only the missing rows.
"""

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from aerowake.functions.periods import HOUR, period_number
from aerowake.sources.folders import Folder
from aerowake.sources.tables import create_empty_df

_MAX_HOUR_PARTITIONS = 10_000
_MAX_PLAUSIBLE_UNIX_TIME = 2**32


def hour_partition(unix_time: Column) -> Column:
    """Return the ``hour`` partition for a Unix time. Implausible times go to partition -1.

    Values wrap around after more than a year, which bounds the partitions a batch can touch.
    """
    hour = period_number(unix_time, HOUR) % _MAX_HOUR_PARTITIONS
    return (
        F.when(unix_time.between(0, _MAX_PLAUSIBLE_UNIX_TIME), hour)
        .otherwise(-1)
        .alias("hour")
    )


def collect_distinct_hours(df: DataFrame) -> list[int]:
    """Collect the distinct ``hour`` values to the driver."""
    return [row.hour for row in df.select("hour").distinct().collect()]


@dataclass(frozen=True)
class HourlyTable:
    """A single-writer table partitioned by ``hour``, which writes supply and reads omit."""

    spark: SparkSession
    path: str
    schema: str

    def read(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``hours`` without listing other partitions."""
        return self._read([""] if hours is None else [f"hour={hour}" for hour in hours])

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating. Use only when duplicates from a replay are safe."""
        _create_append_writer(df).partitionBy("hour").parquet(self.path)

    def add_missing(
        self, df: DataFrame, keys: Sequence[str], hours: Iterable[int]
    ) -> None:
        """Deduplicate on ``keys`` and append the rows not yet in the ``hours`` partitions."""
        self.append(df.dropDuplicates(keys).join(self.read(hours), list(keys), "anti"))

    def add_batch(self, df: DataFrame, key: str, hour: int, batch_id: int) -> None:
        """Write a micro-batch to its own partition, skipping rows an earlier attempt wrote."""
        partition = f"hour={hour}/batch={batch_id}"
        if Folder(self.spark, f"{self.path}/{partition}").exists():
            df = df.join(self._read([partition]), key, "anti")
        _create_append_writer(df).parquet(f"{self.path}/{partition}")

    def _read(self, partitions: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{partition}" for partition in partitions]
        if paths := [path for path in paths if Folder(self.spark, path).exists()]:
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_empty_df(self.spark, self.schema)


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with a random attempt ID so it can't commit a crashed write's output."""
    attempt_id = secrets.randbits(31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
