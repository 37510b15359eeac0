"""Serialize and parse WARC records (ISO 28500) and the HTTP messages they contain."""

import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})
_READ_BYTES = 16 << 20


class MalformedRecordError(ValueError):
    """Raised when a WARC record or HTTP message cannot be parsed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and escaping line breaks in values."""
    non_null_fields = {
        name: str(value) for name, value in fields.items() if value is not None
    }
    lines = (
        f"{name}: {value.translate(_LINE_BREAK_ESCAPES)}".encode()
        for name, value in non_null_fields.items()
    )
    header = [b"WARC/1.1", *lines, b"Content-Length: %d" % len(block)]
    return _CRLF.join([*header, b"", block, b"", b""])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in iter(stream.readline, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no record begins where the last one ended")
        fields = _parse_fields(stream)
        remaining_bytes = parse_int_field(fields, "content-length")
        chunks = []
        if remaining_bytes is None:
            raise MalformedRecordError("a record has no length")
        while remaining_bytes:
            chunks.append(stream.read(min(remaining_bytes, _READ_BYTES)))
            if not chunks[-1]:
                raise MalformedRecordError("the file ends inside a record")
            remaining_bytes -= len(chunks[-1])
        yield fields, b"".join(chunks)


def parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a non-negative integer, or return ``None`` if it is absent."""
    if name in fields and not re.fullmatch("[0-9]{1,18}", fields[name]):
        raise MalformedRecordError(f"{name} is not a number")
    return int(fields[name]) if name in fields else None


def format_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap an HTML payload in an HTTP response with chunked transfer encoding."""
    header = b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8"
    lines = [*header, b"Transfer-Encoding: chunked", b""]
    for start in range(0, len(payload), chunk_bytes):
        chunk = payload[start : start + chunk_bytes]
        lines += [b"%x" % len(chunk), chunk]
    return _CRLF.join([*lines, b"0", b"", b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunk sizes, chunk extensions and trailers."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        raise MalformedRecordError("the HTTP head has no end")
    fields = _parse_fields(io.BytesIO(message[: header_end.end()]))
    if not fields.get("transfer-encoding", "").lower().endswith("chunked"):
        return message[header_end.end() :]

    chunks, delimiter = [], header_end
    while delimiter and (
        size_line := _CHUNK_SIZE_PATTERN.match(message, delimiter.end())
    ):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(message[size_line.end() : size_line.end() + size])
        delimiter = _LINE_END_PATTERN.match(message, size_line.end() + len(chunks[-1]))
    raise MalformedRecordError("the chunked framing is broken")


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().rstrip(_CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
