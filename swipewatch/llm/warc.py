"""Read and write WARC 1.1 files, with revisit records in place of duplicate payloads.

A record is a row of ``record_id``, ``record_type``, ``url``, ``ip_address``, ``captured_at``, ``content_type``,
``payload_digest`` (hex SHA-1), ``http_headers`` and ``payload``. A revisit also references its original record through
``refers_to``, ``refers_to_url`` and ``refers_to_date``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.archives import (
    read_nonblank_line,
    parse_archives,
    read_block,
    split_http,
)
from swipewatch.llm.batches import map_batches
from swipewatch.llm.text import batch_texts
from swipewatch.session import materialize_as_table
from swipewatch.sources.files import HadoopFileSystem

_RECORD_SCHEMA = """record_id string, record_type string, url string, ip_address string, captured_at timestamp,
    content_type string, payload_digest string, refers_to string, refers_to_url string, refers_to_date timestamp,
    http_headers binary, payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_BATCH_BYTES = 4 << 20
# A gzip member ends with its uncompressed size in little-endian order, so up to this size its last byte is zero.
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1


def deduplicate_payloads(
    records: DataFrame, min_bytes: int, precedence: Column | None = None
) -> DataFrame:
    """Keep one response per distinct payload of at least ``min_bytes`` and convert its duplicates to revisit records.

    The response with the highest ``precedence`` is kept, by default the earliest capture. Nulls rank lowest, and ties
    go to the highest record id. A revisit keeps its HTTP headers and the full payload's digest, but no payload.
    Originals are selected by partial aggregation and joined back, so no task collects all copies of a common payload.
    """
    precedence = -F.unix_micros("captured_at") if precedence is None else precedence
    is_eligible = (F.col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    candidate = F.struct(
        precedence.alias("precedence"), "record_id", "url", "captured_at"
    )
    agg_exprs = (F.max(candidate).alias("original"), F.count("*").alias("copies"))
    groups = records.filter(is_eligible).groupBy("payload_digest").agg(*agg_exprs)
    joined = records.join(
        materialize_as_table(groups.filter("copies > 1").drop("copies"), "originals"),
        "payload_digest",
        "left",
    )
    is_revisit = is_eligible & (F.col("original.record_id") != F.col("record_id"))
    return joined.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "payload": F.when(is_revisit, b"").otherwise(F.col("payload")),
            "refers_to": F.when(is_revisit, F.col("original.record_id")),
            "refers_to_url": F.when(is_revisit, F.col("original.url")),
            "refers_to_date": F.when(is_revisit, F.col("original.captured_at")),
        }
    ).drop("original")


def write_warc(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per partition to the new directory ``path``, gzipping each record separately.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial output. The writer emits
    strings as raw bytes, and the line separator it appends supplies the last byte of each gzipped record.
    """

    def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        for chunk in batch_texts(batch["payload"], _BATCH_BYTES):
            yield {
                "value": [
                    _gzip_record(_serialize_record(record))[:-1]
                    for record in batch[chunk].to_pylist()
                ]
            }

    path = str(path)
    map_batches(records, encode_batch, "value binary").selectExpr(
        "string(value)"
    ).write.text(path, "none", lineSep="\0")
    fs = HadoopFileSystem(records.sparkSession)
    for name in fs.names(path):
        if name.endswith(".txt"):
            fs.move(f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz")


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC files (``path``, ``content``) into records. A block with a SHA-1 mismatch is a parse error.

    See ``parse_archives`` for the handling of null, empty and corrupt files.
    """
    return parse_archives(archives, _parse_records, _RECORD_SCHEMA)


def _serialize_record(record: dict) -> bytes:
    block = (record["http_headers"] or b"") + (record["payload"] or b"")
    original_id = record.get("refers_to")
    digest = record["payload_digest"]
    headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": _format_warc_date(record["captured_at"]),
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-IP-Address": record["ip_address"],
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "WARC-Refers-To-Target-URI": _escape_uri(record.get("refers_to_url")),
        "WARC-Refers-To-Date": _format_warc_date(record.get("refers_to_date")),
        "WARC-Payload-Digest": digest and _labelled(bytes.fromhex(digest)),
        "WARC-Block-Digest": _labelled(hashlib.sha1(block).digest()),
        "Content-Type": record["content_type"],
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _gzip_record(record: bytes) -> bytes:
    parts = (
        record[start : start + _MAX_GZIP_MEMBER_BYTES]
        for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(part, compresslevel=4, mtime=0) for part in parts)


def _format_warc_date(timestamp: datetime | None) -> str | None:
    return timestamp and timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _labelled(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    """Convert a base32 or hex SHA-1 digest to hex. Return None for any other algorithm."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t\r\n")
    return headers


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while line := read_nonblank_line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Not a WARC record: {line[:40]!r}")
        headers = _read_headers(stream)
        block = read_block(stream, headers.get("content-length", ""))
        if _parse_sha1_digest(headers.get("warc-block-digest", "")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ValueError(
                f"The block of {headers.get('warc-record-id')} does not have its stated digest"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        captured_at, refers_to_date = (
            headers.get(name) for name in ("warc-date", "warc-refers-to-date")
        )
        yield {
            "record_id": headers.get("warc-record-id", "").strip("<>") or None,
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri", "").strip("<>") or None,
            "ip_address": headers.get("warc-ip-address"),
            "captured_at": datetime.fromisoformat(captured_at) if captured_at else None,
            "content_type": headers.get("content-type"),
            "payload_digest": _parse_sha1_digest(
                headers.get("warc-payload-digest", "")
            ),
            "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "refers_to_url": headers.get("warc-refers-to-target-uri"),
            "refers_to_date": (
                datetime.fromisoformat(refers_to_date) if refers_to_date else None
            ),
            **(
                split_http(block)
                if is_http
                else {"http_headers": b"", "payload": block}
            ),
        }
