"""Shared parsing helpers for ARC and WARC web archives: optionally gzipped files of records wrapping HTTP messages."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.llm.batches import map_batches

_BATCH_BYTES = 8 << 20
# Spark's size limit for a single value.
_MAX_BLOCK_BYTES = (1 << 31) - 1
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as a (``path``, ``content``) row. Each file must fit in a task's memory."""
    return spark.read.load(str(path), "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )


def parse_archives(
    archives_df: DataFrame,
    parser: Callable[[BinaryIO], Iterator[dict]],
    record_schema: str,
) -> DataFrame:
    """Return one row per record from ``parser``, with its ``archive``, per-file ``record_no`` and a null ``error``.

    Records are delimited only by their declared lengths, so parsing cannot resume after an error. A corrupt file yields
    the records before the error, then one row with ``error`` set and no record fields. Null or empty files yield no rows.
    """
    schema = f"archive string, record_no long, {record_schema}, error string"
    column_names = StructType.fromDDL(schema).names

    def parse_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            for record_no, record in enumerate(
                _parse_until_error(parser, content.as_py() or b"")
            ):
                rows.append({**record, "archive": path, "record_no": record_no})
                if (
                    buffered_bytes := buffered_bytes + len(record.get("payload", b""))
                ) > _BATCH_BYTES:
                    yield {
                        name: [row.get(name) for row in rows] for name in column_names
                    }
                    rows, buffered_bytes = [], 0
            if rows:
                yield {name: [row.get(name) for row in rows] for name in column_names}

    return map_batches(archives_df.select("path", "content"), parse_batch, schema)


def _parse_until_error(
    parser: Callable[[BinaryIO], Iterator[dict]], content: bytes
) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parser(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield {"error": str(exc)}


def read_nonblank_line(stream: BinaryIO) -> bytes:
    """Return the next non-blank line, stripped of surrounding whitespace, or empty bytes at EOF."""
    return next(
        filter(None, (line.strip() for line in iter(stream.readline, b""))), b""
    )


def read_block(stream: BinaryIO, declared_length: str) -> bytes:
    """Read exactly ``declared_length`` bytes. Raise ``ValueError`` for an invalid length or a truncated record."""
    if not declared_length.isdecimal() or int(declared_length) > _MAX_BLOCK_BYTES:
        raise ValueError(f"Bad record length: {declared_length[:40]!r}")
    if len(block := stream.read(int(declared_length))) < int(declared_length):
        raise ValueError(
            f"A record of {declared_length} bytes is cut off after {len(block)}"
        )
    return block


def split_http(block: bytes) -> dict[str, bytes]:
    """Split a block into ``http_headers`` (including the blank line) and ``payload``. Non-HTTP blocks are all payload."""
    header_end = 0
    if block.startswith(b"HTTP/"):
        header_end = (
            separator.end() if (separator := _BLANK_LINE.search(block)) else len(block)
        )
    return {"http_headers": block[:header_end], "payload": block[header_end:]}
