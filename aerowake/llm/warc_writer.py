"""Write pages as WARC archives, storing duplicates as revisit records and segmenting large records."""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowake.llm.frames import utf8
from aerowake.llm.task_files import create_file
from aerowake.llm.warc_format import format_chunked_response, format_record
from aerowake.llm.words import iter_text_chunks
from aerowake.operators.joins import lookup_join
from aerowake.sources.folders import Folder

PAGE_ID_FIELD = "Aerowake-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class WarcLayout:
    """Record layout options. Payloads smaller than ``revisit_bytes`` are not deduplicated."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    revisit_bytes: int = 100
    gzip_level: int = 1


def write_warc(
    pages: DataFrame,
    path: str,
    layout: WarcLayout = WarcLayout(),
    date: datetime | None = None,
) -> int:
    """Write one record per page to a new or empty directory and return the number of files.

    Each task streams its pages into one ``.warc.gz`` file, with one gzip member per record. Among
    pages with identical payloads, the one with the smallest ``page_id`` is written as a response and
    the rest as revisits.

    Null HTML is written as an empty payload. Null URLs and IDs are omitted from the header, and null
    IDs sort last. Rows that tie for the smallest ID are all responses. Empty input writes no files.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id, uri = uuid.uuid4(), folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        rows = (
            row for chunk, _ in iter_text_chunks(batches) for row in chunk.to_pylist()
        )
        if first_row := next(rows, None):
            with create_file(f"{uri}/{file_name}") as archive:
                for index, page in enumerate(chain([first_row], rows)):
                    for record in _format_page_records(
                        page,
                        uuid.uuid5(run_id, f"{file_name} {index}"),
                        timestamp,
                        layout,
                    ):
                        archive.write(
                            zlib.compress(record, layout.gzip_level, _GZIP_WINDOW)
                        )
            yield pa.record_batch({"file": [file_name]})

    return (
        _with_revisit_references(pages, layout)
        .mapInArrow(write_partition, "file string")
        .count()
    )


def _with_revisit_references(pages: DataFrame, layout: WarcLayout) -> DataFrame:
    """Add the original's ID and URL to each revisit. Finding originals shuffles digests, not payloads."""
    payloads = pages.select("page_id", "url", utf8("html").alias("text"))
    payloads = payloads.withColumn("digest", F.sha2("text", 256))
    sort_key = F.struct(F.isnull("page_id").alias("last"), "page_id", "url")
    originals = (
        payloads.filter(F.octet_length("text") >= layout.revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    is_revisit = F.col("pages").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    return lookup_join(payloads, originals, ["digest"]).select(
        *payloads.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _format_page_records(
    page: dict, record_id: uuid.UUID, timestamp: str, layout: WarcLayout
) -> Iterator[bytes]:
    """Serialize a page as a revisit record, or as a response followed by any continuation records."""
    common_fields = {"WARC-Date": timestamp, "WARC-Target-URI": page["url"]}
    fields = common_fields | {
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
    }
    if page["original"]:
        revisit_fields = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": page["original"]["url"],
            "WARC-Refers-To-Date": timestamp,
        }
        yield format_record({"WARC-Type": "revisit"} | fields | revisit_fields, b"")
        return

    block = format_chunked_response(page["text"], layout.chunk_bytes)
    fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http;msgtype=response",
    } | fields
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                **common_fields,
                "WARC-Record-ID": f"<{uuid.uuid5(record_id, str(segment_number)).urn}>",
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield format_record(fields, block[offset : offset + layout.segment_bytes])
