"""Read and write directories of JSON Lines files, the monitor's output format."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from aerowake.functions.periods import utc_hour_label, utc_text
from aerowake.operators.joins import lookup_join
from aerowake.session import session_defaults
from aerowake.sources.files import list_files
from aerowake.sources.folders import Folder
from aerowake.sources.tables import create_empty_df
from aerowake.workspace import materialize

WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Gzip files aren't splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "50000",
}

# Keep one writer open per hour partition so tasks don't have to sort by hour and spill.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "100"}

# Partition column for outputs that grow with traffic, so readers can prune old hours.
HOUR_COLUMN = "processing_hour"
_HOUR_FORMAT = "%Y-%m-%dT%H"

# Initial lookback when searching for the latest rows, and the tolerated clock skew.
_INITIAL_LOOKBACK = timedelta(minutes=2)
_CLOCK_SKEW = timedelta(minutes=1)

_DAMAGE = "_damaged_line"
_FILE = "_file"
_GZIP_FILE = "_gzip_file"

# On a mounted disk, one truncated file would fail the whole read with a Hadoop checksum error.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def with_processing_hour(df: DataFrame) -> DataFrame:
    """Add the hour partition column, derived from ``processing_time``."""
    return df.withColumn(HOUR_COLUMN, utc_hour_label("processing_time"))


def write_json(df: DataFrame, path: str) -> None:
    """Write gzipped JSON to a new directory, partitioned by hour if that column is present."""
    partition_cols = [HOUR_COLUMN] if HOUR_COLUMN in df.columns else []
    with session_defaults(
        df.sparkSession, _CONCURRENT_WRITER_CONFIG if partition_cols else {}
    ):
        df.write.options(**WRITE_OPTIONS, **_GZIP_OPTIONS).partitionBy(
            *partition_cols
        ).json(path)


def filter_rows_from_valid_files(
    df: DataFrame, keep: Column | None = None
) -> DataFrame:
    """Return the rows that match ``keep`` and come from files with no corrupt records.

    Files are parsed once and the rows materialized, so downstream steps see a consistent snapshot
    of a growing directory. Gzip files must also be complete and pass their checksum.
    """
    is_corrupt = F.col(_DAMAGE).isNotNull()
    if keep is not None:
        df = df.filter(keep | is_corrupt)
    observation = Observation()
    metrics = (
        F.count_if(is_corrupt).alias("bad_lines"),
        F.collect_set(_GZIP_FILE).alias("gzip"),
    )
    df = materialize(df.observe(observation, *metrics).drop(HOUR_COLUMN, _GZIP_FILE))
    if observation.get["bad_lines"]:
        df = lookup_join(
            df, df.filter(is_corrupt).select(_FILE).distinct(), [_FILE], "anti"
        )
    if uris := observation.get["gzip"]:
        df = lookup_join(
            df, _find_corrupt_gzip_files(df.sparkSession, uris), [_FILE], "anti"
        )
    return df.drop(_FILE, _DAMAGE)


def _find_corrupt_gzip_files(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return the IDs of files that fail to decompress. Each task buffers one whole file at a time.

    Read line by line, a corrupt file may end early without producing a corrupt record. Read with
    ``wholetext``, it produces no row.
    """
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    reader = spark.read.options(**_NO_CHECKSUM_OPTIONS, ignoreCorruptFiles=True)
    valid_files = reader.text(paths, wholetext=True).select(_file_id())
    files = spark.createDataFrame(pa.table({"uri": uris})).select(
        F.xxhash64("uri").alias(_FILE)
    )
    return files.exceptAll(valid_files)


def _file_id() -> Column:
    return F.xxhash64("_metadata.file_path")


@dataclass(frozen=True)
class JsonFolder:
    """A snapshot of a JSON directory with a fixed schema. A missing directory reads as empty."""

    spark: SparkSession
    path: str
    schema: str

    @cached_property
    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    @cached_property
    def last_written(self) -> datetime | None:
        """The modification time of the latest file."""
        partition = (
            f"{HOUR_COLUMN}={self._hours[-1]:{_HOUR_FORMAT}}" if self._hours else ""
        )
        max_mtime_df = list_files(self.spark, f"{self.path}/{partition}").agg(
            F.max("modified_at")
        )
        return max_mtime_df.toArrow()[0][0].as_py()

    def rows(self) -> DataFrame:
        """Read all rows without corruption checks. Skips a streaming sink's uncommitted files."""
        if not self.exists:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).json(self.path).drop(HOUR_COLUMN)

    def intact(self, since: datetime | None = None) -> DataFrame:
        """Read rows from valid files, optionally only ``since`` a time if partitioned by hour.

        A file is never older than its rows' ``processing_time``, so older files are skipped unread.
        """
        if not self.exists:
            return create_empty_df(self.spark, self.schema)
        raw_df = self._listed_lines
        if since is None:
            return filter_rows_from_valid_files(raw_df)
        is_string = dict(raw_df.dtypes)["processing_time"] == "string"
        processing_time = (
            F.col("processing_time") if is_string else utc_text("processing_time")
        )
        return filter_rows_from_valid_files(
            raw_df.filter(F.col(HOUR_COLUMN) >= f"{since:{_HOUR_FORMAT}}").filter(
                F.col("_metadata.file_modification_time") >= since - _CLOCK_SKEW
            ),
            keep=processing_time >= f"{since:%Y-%m-%d %H:%M:%S}",
        )

    def newest(self, has_enough_rows: Callable[[DataFrame], bool]) -> DataFrame:
        """Read the latest valid rows, looking back in whole minutes until ``has_enough_rows``."""
        for since in self._ever_earlier():
            if has_enough_rows(df := self.intact(since)):
                return df
        return self.intact()

    def follow(self) -> DataFrame:
        """Stream raw rows from new files. Pass each batch to ``filter_rows_from_valid_files``."""
        return self._lines(self.spark.readStream)

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = f"{self.schema}, {_DAMAGE} string, {HOUR_COLUMN} string"
        if not Folder(self.spark, f"{self.path}/_spark_metadata").exists():
            # ``filter_rows_from_valid_files`` drops corrupt gzip files. Streaming sinks have none.
            reader = reader.option("ignoreCorruptFiles", True)
        raw_df = reader.options(**_NO_CHECKSUM_OPTIONS).json(
            self.path,
            schema,
            columnNameOfCorruptRecord=_DAMAGE,
            pathGlobFilter="*.{json,json.gz}",
        )
        uri = F.col("_metadata.file_path")
        return raw_df.withColumns(
            {_FILE: _file_id(), _GZIP_FILE: F.when(uri.endswith(".gz"), uri)}
        )

    @cached_property
    def _listed_lines(self) -> DataFrame:
        return self._lines(self.spark.read)

    @cached_property
    def _hours(self) -> list[datetime]:
        return [
            datetime.strptime(name, f"{HOUR_COLUMN}={_HOUR_FORMAT}").replace(tzinfo=UTC)
            for name in Folder(self.spark, self.path).names()
            if name.startswith(HOUR_COLUMN)
        ]

    def _ever_earlier(self) -> Iterator[datetime]:
        if not self._hours:
            return
        if self.last_written:
            cutoff = (self.last_written - _INITIAL_LOOKBACK).replace(
                second=0, microsecond=0
            )
            if cutoff < self._hours[-1] + timedelta(hours=1):
                yield cutoff
        lookback_partitions = 1
        while lookback_partitions < len(self._hours):
            yield self._hours[-lookback_partitions]
            lookback_partitions *= 2
