"""Tests for WARC round trips and for reading hand-built files with simulated corruption."""

import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerowake.llm.warc_format import (
    MalformedRecordError,
    format_chunked_response,
    extract_http_payload,
)
from aerowake.llm.warc_reader import index_captures, read_warc
from aerowake.llm.warc_writer import WarcLayout, write_warc
from tests.llm.corpora import (
    PAGES_SCHEMA,
    normalize_rows,
    random_text,
    table,
    with_conflicting_columns,
)

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-ENCODING: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;name=value\r\nhello\r\nB\r\n, \r\n0\r\n end\r\n0\r\nTrailer: x\r\n\r\n"
)
DUPLICATE_TEXT = "é" * 50
ROWS = [
    (5, "http://a.example/5", DUPLICATE_TEXT),
    (3, None, DUPLICATE_TEXT),
    (3, None, DUPLICATE_TEXT),
    (None, "http://a.example/\r\nWARC-Type: none", DUPLICATE_TEXT),
    (6, "http://a.example/6", "x" * 99),
    (7, "http://a.example/7", "x" * 99),
    (8, "http://a.example/8", None),
    (9, "http://a.example/9", ""),
    (
        10,
        "http://a.example/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n" * 9,
    ),
    (11, "http://a.example/11", random_text(1, 250_000)),
]


def record(kind, block, **fields):
    field_lines = (
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\nwarc-type:\r\n  {kind}\r\n{''.join(field_lines)}"
    header += f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_segmented_records(record_id, total=len(CHUNKED_RESPONSE)):
    origin_field = {"Segment_Origin_ID": record_id}
    length_field = {"Segment_Total_Length": total}
    return [
        record(
            "response", CHUNKED_RESPONSE[:20], Record_ID=record_id, Segment_Number=1
        ),
        record(
            "continuation", CHUNKED_RESPONSE[20:63], Segment_Number=2, **origin_field
        ),
        record(
            "continuation",
            CHUNKED_RESPONSE[63:],
            Segment_Number=3,
            **origin_field,
            **length_field,
        ),
    ]


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(format_chunked_response(payload, chunk_bytes)) == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhel", b"2\r\nhello\r\n0\r\n\r\n", b"-1\r\n"]
)
def test_malformed_chunked_encoding_raises(body):
    with pytest.raises(MalformedRecordError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_segmented_pages_round_trip_byte_for_byte(spark, tmp_path, any_size):
    warc_dir = str(tmp_path / "with space %41")
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, ROWS))
    assert (
        write_warc(pages_df, warc_dir, WarcLayout(segment_bytes=150, chunk_bytes=37))
        >= 1
    )
    records_df = read_warc(spark, warc_dir)

    def make_expected_capture(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == DUPLICATE_TEXT and page_id != 3
        type_fields = ("revisit", 3) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_fields,
            None,
        )

    index = index_captures(records_df).drop("url", "n_segments").collect()
    assert normalize_rows(index) == normalize_rows(
        make_expected_capture(*row) for row in ROWS
    )
    delimiter_row = records_df.filter("page_id = '10'").first()
    assert (
        delimiter_row.url,
        delimiter_row.payload.decode(),
        delimiter_row.n_segments,
    ) == (*ROWS[8][1:], 4)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, warc_dir)


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    valid = make_segmented_records("good")
    gap = make_segmented_records("gap")
    no_last = make_segmented_records("open")
    no_first = make_segmented_records("headless")
    wrong_length = make_segmented_records("wrong", total=5)
    (tmp_path / "a.warc").write_bytes(
        b"".join([valid[2], gap[0], gap[2], valid[1], *wrong_length])
    )
    gzip_members = [valid[1], valid[0], *no_last[:2], *no_first[1:]]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))

    actual = {
        row.record_id: row[-2:] for row in read_warc(spark, str(tmp_path)).collect()
    }
    incomplete = (None, "segments are missing or contradict each other")
    assert actual == dict.fromkeys(["gap", "open", "headless"], incomplete) | {
        "good": (b"hello, \r\n0\r\n end", None),
        "wrong": (None, "the total length differs"),
    }


def test_corruption_does_not_affect_preceding_records(spark, tmp_path):
    valid = record("response", b"HTTP/1.0 200 OK\r\n\r\nplain")
    wrong_digest = record(
        "response", CHUNKED_RESPONSE, Payload_Digest=f"sha256:{'0' * 64}"
    )
    orphan_revisit = record("revisit", b"", Payload_Digest="sha1:UNKNOWN")
    (tmp_path / "cut.warc").write_bytes(
        valid + wrong_digest + orphan_revisit + valid[:-9]
    )
    (tmp_path / "noise.warc.gz").write_bytes(b"not compressed")

    index = index_captures(read_warc(spark, str(tmp_path))).collect()
    assert [row.payload_bytes for row in index if not row.problem] == [5]
    assert sorted(row.problem[:18] for row in index if row.problem) == [
        "Not a gzipped file",
        "the digest differs",
        "the file ends insi",
        "the response is mi",
    ]


def test_empty_input_writes_no_files_and_reads_back_empty(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert index_captures(read_warc(spark, str(tmp_path / "none"))).collect() == []
