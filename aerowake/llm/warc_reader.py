"""Read WARC archives, reassembling segmented records and decoding chunked transfer encoding.

Tasks stream the files and decode unsegmented records without a shuffle. Only segments are shuffled:
they may span multiple files, so they are grouped by origin record ID.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerowake.llm.task_files import open_file
from aerowake.llm.warc_format import (
    MalformedRecordError,
    extract_http_payload,
    parse_int_field,
    parse_records,
)
from aerowake.llm.warc_writer import PAGE_ID_FIELD
from aerowake.workspace import materialize

# Maps each column to the WARC header field it is copied from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}
_HEADER_COLUMNS = [(name, pa.string()) for name in (*_FIELDS, "file")]
_RECORD_SCHEMA = pa.schema(
    [
        *_HEADER_COLUMNS,
        ("n_segments", "int32"),
        ("payload", "binary"),
        ("problem", "string"),
    ]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_HEADER_COLUMNS,
        ("origin", "string"),
        ("number", "int64"),
        ("total", "int64"),
        ("block", "binary"),
    ]
)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per logical record.

    The columns are ``record_id, record_type, url, date, content_type, declared_digest, page_id,
    file, n_segments, payload, problem``. The payload of an HTTP message is its decoded body.

    Nothing is silently dropped. A record with missing or conflicting segments, a total length
    mismatch or malformed framing has ``problem`` set and a null payload. A corrupt file yields the
    records before the corruption, plus one error row naming the file. Segments are deduplicated.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(path).select("path")
    )

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _decode_record(record)
            for record in _read_physical_records(batches)
            if record["number"] is None
        )
        return _to_record_batches(records, _RECORD_SCHEMA)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                record
                for record in _read_physical_records(batches)
                if record["number"] is not None
            ),
            _SEGMENT_SCHEMA,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (_decode_record(row) for batch in batches for row in batch.to_pylist()),
            _RECORD_SCHEMA,
        )

    reassembled = _reassemble_segments(
        files.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    schema = from_arrow_schema(_RECORD_SCHEMA)
    return files.mapInArrow(read_unsegmented, schema).union(
        reassembled.mapInArrow(decode_batches, schema)
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Build an index of the responses, revisits and error rows in ``records``.

    The columns are ``page_id, url, payload_bytes, payload_digest, record_type, refers_to,
    n_segments, problem``. Length and SHA-256 are computed from the actual payload. A revisit
    inherits both from the response with the same declared digest, and ``refers_to`` holds that
    response's ``page_id`` (the smallest, if several match). Unmatched revisits have ``problem`` set.
    """
    is_response, is_revisit = (
        F.col("record_type") == record_type for record_type in ("response", "revisit")
    )
    payload = F.when(is_response, F.col("payload"))
    captures = materialize(
        records.filter(is_response | is_revisit | F.col("problem").isNotNull()).select(
            F.col("page_id").try_cast("long").alias("page_id"),
            F.octet_length(payload).cast("long").alias("payload_bytes"),
            F.sha2(payload, 256).alias("payload_digest"),
            *("url", "record_type", "declared_digest", "n_segments", "problem"),
        )
    )
    sort_key = F.struct(
        F.isnull("page_id"), "page_id", "payload_bytes", "payload_digest"
    )
    decoded_responses = captures.filter(F.col("payload_digest").isNotNull())
    originals = materialize(
        decoded_responses.groupBy("declared_digest").agg(
            F.min(sort_key).alias("original")
        )
    )
    revisits = captures.filter(is_revisit).join(originals, "declared_digest", "left")
    non_revisits = captures.filter(~is_revisit.eqNullSafe(True))

    declared_sha256 = F.lower(
        F.regexp_extract("declared_digest", r"(?i)^sha-?256:(\p{XDigit}{64})$", 1)
    )
    validation_error = F.when(
        is_revisit & F.isnull("original"), "the response is missing"
    ).when(
        (declared_sha256 != "") & (declared_sha256 != F.col("payload_digest")),
        "the digest differs",
    )
    return revisits.unionByName(non_revisits, allowMissingColumns=True).select(
        "page_id",
        "url",
        *(
            F.coalesce(n, f"original.{n}").alias(n)
            for n in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "n_segments",
        F.coalesce("problem", validation_error).alias("problem"),
    )


def _read_physical_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the physical records of the listed files, plus an error row for each corrupt file."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as raw_stream:
            stream = io.BufferedReader(raw_stream)
            if path.endswith(".gz"):
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
            try:
                for fields, block in parse_records(stream):
                    header = {
                        name: fields.get(field) for name, field in _FIELDS.items()
                    }
                    yield header | {
                        "file": path,
                        "origin": fields.get(
                            "warc-segment-origin-id", header["record_id"]
                        ),
                        "number": parse_int_field(fields, "warc-segment-number"),
                        "total": parse_int_field(fields, "warc-segment-total-length"),
                        "block": block,
                        "n_segments": 1,
                    }
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield {
                    "file": path,
                    "number": None,
                    "block": b"",
                    "problem": str(error),
                }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Sort, deduplicate and validate segments by origin ID. Each group holds one logical record."""
    segment = F.struct("number", "total", "block")
    header = F.struct("number", *(name for name, _ in _HEADER_COLUMNS))
    distinct_parts = F.filter(
        "parts", lambda part, index: ~part.eqNullSafe(F.get("parts", index - 1))
    )
    groups = (
        segments.groupBy("origin")
        .agg(
            F.sort_array(F.collect_list(segment)).alias("parts"),
            F.min(header).alias("head"),
        )
        .withColumn("parts", distinct_parts)
    )
    num_segments = F.size("parts")
    declared_length = F.element_at("parts.total", -1)
    is_contiguous = F.col("parts.number") == F.sequence(
        F.lit(1).cast("long"), num_segments.cast("long")
    )
    problem = F.when(
        ~is_contiguous | declared_length.isNull(),
        "segments are missing or contradict each other",
    )
    problem = problem.when(
        _total_length("parts.block") != declared_length, "the total length differs"
    )
    return groups.select(
        F.col("origin").alias("record_id"),
        *(f"head.{name}" for name, _ in _HEADER_COLUMNS[1:]),
        num_segments.alias("n_segments"),
        F.col("parts.block").alias("blocks"),
        problem.alias("problem"),
    )


def _total_length(blocks_col: str) -> Column:
    return F.aggregate(
        blocks_col,
        F.lit(0).cast("long"),
        lambda acc, block: acc + F.octet_length(block),
    )


def _decode_record(record: dict) -> dict:
    """Return the record with its decoded ``payload``, or with ``problem`` set if it is invalid."""
    if "blocks" in record:
        record["block"] = b"".join(record.pop("blocks"))
    if record.get("problem"):
        return record
    block = record["block"]
    is_http = block and (record["content_type"] or "").lower().startswith(
        "application/http"
    )
    try:
        return record | {"payload": extract_http_payload(block) if is_http else block}
    except MalformedRecordError as error:
        return record | {"problem": str(error)}


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(record)
        buffered_bytes += len(record["block"]) + _ROW_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
