"""Helpers for building test flight records as DataFrames, messages and files."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aerowake import schemas
from aerowake.operators.snapshots import VECTOR_FIELD_INDEXES

# 2025-03-15 00:00:00 UTC, aligned to batch, window, hour and day boundaries.
MIDNIGHT = 1_741_996_800

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(second: float) -> datetime:
    """Return the UTC timestamp ``second`` seconds after ``MIDNIGHT``."""
    return datetime.fromtimestamp(MIDNIGHT + second, UTC)


def flight(second: int = 0, **changes: object) -> dict:
    """Build a typical record for a cruising aircraft, observed ``second`` seconds after ``MIDNIGHT``."""
    return {
        "icao24": "a00001",
        "callsign": "ABC1",
        "origin_country": "Norland",
        "longitude": 8.5,
        "latitude": 47.25,
        "baro_altitude": 10_000.0,
        "velocity": 230.0,
        "vertical_rate": 0.0,
        "heading": 180.0,
        "on_ground": False,
        "position_time": MIDNIGHT + second,
    } | changes


def as_json(record: dict) -> str:
    """Serialize a record as a JSON message payload."""
    fields = {
        name.replace("position_time", "timestamp"): value
        for name, value in record.items()
    }
    payload = {key: "NaN" if _is_nan(value) else value for key, value in fields.items()}
    return json.dumps(payload, ensure_ascii=False)


def as_response(records: Iterable[dict]) -> str:
    """Build an API response body with one state vector per record."""
    field_by_index = {index: name for name, index in VECTOR_FIELD_INDEXES.items()}
    vectors = [
        [record.get(field_by_index.get(index)) for index in range(17)]
        for record in records
    ]
    vectors = [
        [None if _is_nan(value) else value for value in vector] for vector in vectors
    ]
    return json.dumps({"time": MIDNIGHT, "states": vectors})


def make_snapshot(snapshot_id: int, records: Iterable[dict], **changes: object) -> dict:
    """Build a snapshot row for a successful API call."""
    return {
        "snapshot_id": snapshot_id,
        "run_id": 1,
        "fetched_at": timestamp_at(10 * snapshot_id),
        "http_status": 200,
        "response_body": as_response(records),
    } | changes


def table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Nested columns are not supported."""
    fields = (field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES.get(type_name, type_name)) for name, type_name in fields
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def write_parquet(path: Path, rows: Iterable[dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)
    return str(path)


def frame(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def make_states_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Build a states DataFrame, defaulting ``state_id`` to the row index and ``received_at`` to midnight."""
    states = (
        {"state_id": n, "received_at": timestamp_at(0)} | row
        for n, row in enumerate(records)
    )
    return frame(spark, states, schemas.STATES_SCHEMA)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    ]


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
