"""Batch and streaming readers for the Parquet input tables, using fixed schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowake import schemas
from aerowake.sources.folders import Folder

TABLE_SCHEMAS = {
    "flight_states": schemas.STATES_SCHEMA,
    "flight_messages": schemas.MESSAGES_SCHEMA,
    "api_snapshots": schemas.SNAPSHOTS_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "dashboard_refreshes": schemas.REFRESHES_SCHEMA,
    "stored_models": schemas.MODELS_SCHEMA,
    "stored_trees": schemas.TREES_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory. Set ``spread`` to repartition for costly per-row work."""
    df = spark.read.schema(schema).parquet(path)
    return _repartition_if_needed(df, path) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table by name."""
    return read_parquet(
        spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name], spread
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory. By default a micro-batch reads all available files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts directories and globs, so turn a single file path into a glob.
    pattern = re.sub(r".$", r"[\g<0>]", path) if Folder(spark, path).is_file() else path
    return reader.parquet(pattern, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream."""
    path = get_table_path(data_dir, name)
    df = stream_parquet(spark, path, TABLE_SCHEMAS[name])
    return _repartition_if_needed(df, path) if spread else df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the scan (one task per row group) would use at most half."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * Folder(df.sparkSession, path).row_groups() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])
