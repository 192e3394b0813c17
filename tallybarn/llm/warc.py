"""Read WARC archives (ISO 28500) into a DataFrame of records with their HTTP status, headers and payload."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_HEADER_FIELDS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("value", pa.string())])
)
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("record_no", pa.int64()),
        ("warc_headers", pa.map_(pa.string(), pa.string())),
        ("status", pa.int32()),
        ("http_headers", _HEADER_FIELDS_TYPE),
        ("payload", pa.binary()),
        ("damage", pa.string()),
    ]
)
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10
# Maximum size of a Spark binary value.
_MAX_RECORD_BYTES = 2**31 - 1
_GZIP_MAGIC = b"\x1f\x8b\x08"
_DECOMPRESS_CHUNK_BYTES = 16 << 10
# Gzip members that decompress to more than this are not buffered in memory, but decompressed again as a stream.
_HELD_BYTES = 32 << 20
_CONTENT_LENGTH = re.compile(r"[0-9]{1,20}")
_RECORD_START = re.compile(rb"\nWARC/[\d.]+\r?\n[\w-]+:")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped archives at ``path``. Spark limits each binary file to 2 GB."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse ``content`` into one row per record, keyed by the archive ``path`` and ``record_no``.

    The other columns are ``record_id``, ``warc_type``, ``url``, ``captured_at``, all ``warc_headers``, the HTTP
    ``status``, the ``http_headers`` in order, and the raw ``payload`` as transferred. Header names are
    lower-cased, and missing or unparseable values are null.

    The ``damage`` column flags records that are truncated, have an incorrect length or come from a corrupt gzip member.
    Each run of non-record data also produces a flagged row. Parsing resumes at the next record or member. Null and
    empty archives produce no rows, duplicate archives are parsed again, and empty input produces empty output.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_no, record in enumerate(
                    _iter_records(content.as_py() or b"")
                ):
                    rows.append({"path": path, "record_no": record_no, **record})
                    size += len(record.get("payload", b"")) + _HEADER_BYTES
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    records = archives.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "record_id": warc_header("warc-record-id"),
            "warc_type": F.lower(warc_header("warc-type")),
            "url": F.btrim(warc_header("warc-target-uri"), F.lit("<>")),
            "captured_at": warc_header("warc-date").try_cast("timestamp"),
        }
    )


def warc_header(name: str) -> Column:
    """Return the value of a WARC header, given its lower-case name."""
    return F.try_element_at("warc_headers", F.lit(name))


def http_header(name: str) -> Column:
    """Return the first value of an HTTP header, given its lower-case name."""
    return F.get(
        F.col("http_headers.value"),
        (F.array_position("http_headers.name", name) - 1).cast("int"),
    )


def _iter_records(content: bytes) -> Iterator[dict]:
    """Yield an archive's records. Each gzip member is validated before any of its records are yielded."""
    if not content.startswith(_GZIP_MAGIC[:2]):
        yield from _parse_record_stream(io.BytesIO(content))
        return
    start, previous_valid = 0, True
    while start < len(content):
        if member := _read_valid_member(content, start):
            stream, end = member
            yield from _parse_record_stream(stream)
        else:
            end = content.find(_GZIP_MAGIC, start + 1)
            end = end if end > 0 else len(content)
            # Don't report zero padding, or gzip magic bytes that may just be part of the previous corrupt member.
            is_reported = not (previous_valid and content[start:end].strip(b"\0"))
            for record in _recover_records(content[start:end]):
                is_reported = True
                yield record | {"damage": "broken compression"}
            if not is_reported:
                yield {"damage": "broken compression"}
        start, previous_valid = end, bool(member)


def _read_valid_member(content: bytes, start: int) -> tuple[BinaryIO, int] | None:
    """Return the decompressed stream and end offset of the gzip member at ``start``, or None if truncated or corrupt."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffered = []
    size = 0
    end = start
    while not decompressor.eof:
        chunk = content[end : end + _DECOMPRESS_CHUNK_BYTES]
        try:
            data = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk:
            return None
        size = size + len(data)
        end = end + len(chunk) - len(decompressor.unused_data)
        if size <= _HELD_BYTES:
            buffered.append(data)
    return (
        io.BytesIO(b"".join(buffered))
        if size <= _HELD_BYTES
        else _open_gzip_member(content[start:end])
    ), end


def _open_gzip_member(member: bytes) -> BinaryIO:
    return gzip.GzipFile(fileobj=io.BytesIO(member))


def _recover_records(member: bytes) -> Iterator[dict]:
    """Recover records from a corrupt gzip member, up to the point where decompression fails."""
    stream = _open_gzip_member(member)
    data = io.BytesIO()
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        while chunk := stream.read1():
            data.write(chunk)
    data.seek(0)
    return (record for record in _parse_record_stream(data) if "warc_headers" in record)


def _parse_record_stream(stream: BinaryIO) -> Iterator[dict]:
    line, skipping = stream.readline(), False
    while line:
        if not line.startswith(b"WARC/"):
            if line.strip() and not skipping:
                skipping = True
                yield {"damage": "not a record"}
            line = stream.readline()
            continue
        header_lines = []
        while (line := stream.readline()).rstrip(b"\r\n"):
            header_lines.append(line)
        headers = dict(reversed(_fields(b"".join(header_lines))))
        length = headers.get("content-length", "")
        skipping = not (
            _CONTENT_LENGTH.fullmatch(length) and int(length) <= _MAX_RECORD_BYTES
        )
        if skipping:
            yield {"warc_headers": headers, "damage": "no usable length"}
            continue
        block, damage, line = _block(stream, int(length))
        yield {"warc_headers": headers, **_parse_http_message(block), "damage": damage}


def _block(stream: BinaryIO, length: int) -> tuple[bytes, str | None, bytes]:
    """Read a record's content block and return it with its ``damage`` value and the next non-blank line.

    If the declared length does not end at a record boundary, the block extends to the start of the next record.
    """
    start = stream.tell()
    block = stream.read(length)
    blank_lines = 0
    while (line := stream.readline()) in (b"\r\n", b"\n"):
        blank_lines += 1
    has_valid_terminator = blank_lines >= 2 and not _RECORD_START.search(block)
    if len(block) == length and (
        not line.strip() or line.startswith(b"WARC/") or has_valid_terminator
    ):
        return block, None, line
    stream.seek(start)
    lines = []
    while (line := stream.readline()) and not line.startswith(b"WARC/"):
        lines.append(line)
    block = b"".join(lines)
    if not line and len(block) < length:
        return block, "cut off", line
    return block.removesuffix(b"\r\n\r\n"), "wrong length", line


def _parse_http_message(block: bytes) -> dict:
    status = _STATUS_LINE.match(block)
    if not status:
        return {"payload": block}
    separator = _BLANK_LINE.search(block)
    head_end, body_start = separator.span() if separator else (len(block), len(block))
    headers = _fields(block[status.end() : head_end])
    return {
        "status": int(status[1]),
        "http_headers": headers,
        "payload": block[body_start:],
    }


def _fields(head: bytes) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
    )
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in lines if colon
    ]
