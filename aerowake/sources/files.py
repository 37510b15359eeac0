"""Read files into DataFrames, either whole with their metadata or as a stream of lines."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake.operators.landing import DATA_FILE_PATTERN
from aerowake.schemas import LANDING_FILES_SCHEMA
from aerowake.sources.folders import Folder, resolve_arrow_path
from aerowake.sources.tables import create_empty_df


def get_small_file_config(spark: SparkSession) -> dict[str, str]:
    """Return Spark config tuned for reading many small files.

    By default Spark uses one listing task per file and one read task per few dozen files.
    """
    listing_tasks = 4 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` with the ``landing_files`` schema; empty if ``root`` is missing.

    Hidden and zero-length files are skipped. Files are only opened if ``file_text`` is used.
    """
    if not Folder(spark, root).exists():
        return create_empty_df(spark, LANDING_FILES_SCHEMA)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return _as_landing_files(files)


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Like ``list_files``, but include hidden and zero-length files with an empty ``file_text``."""

    def list_skipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_arrow_path(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            infos = [filesystem.get_file_info(f"{root_path}/{name}")]
            if not infos[0].is_file:
                infos = filesystem.get_file_info(
                    fs.FileSelector(infos[0].path, recursive=True)
                )
            rows = [
                {
                    "path": uri + info.path.removeprefix(root_path),
                    "modificationTime": info.mtime,
                }
                for info in infos
                if info.is_file
                and (not info.size or info.base_name.startswith((".", "_")))
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    uri = Folder(spark, root).uri
    names = Folder(spark, root).names()
    entries = spark.createDataFrame([(name,) for name in names], "name string")
    skipped = entries.mapInArrow(
        list_skipped, "path string, modificationTime timestamp"
    )
    return list_files(spark, root).union(
        _as_landing_files(skipped.withColumn("content", F.lit("")))
    )


def stream_lines(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each line of the data files under ``root`` as a ``source_file`` and ``payload``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(
        root, lineSep="\n", pathGlobFilter=DATA_FILE_PATTERN, recursiveFileLookup=True
    )
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("payload"),
    )


def _as_landing_files(files: DataFrame) -> DataFrame:
    path_parts = F.split("path", "/")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )
