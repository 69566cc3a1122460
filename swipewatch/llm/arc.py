"""Read legacy ARC files (versions 1 and 2) and convert them to WARC."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.sql import let
from swipewatch.llm.archives import (
    read_nonblank_line,
    parse_archives,
    read_block,
    split_http,
)
from swipewatch.llm.warc import deduplicate_payloads, write_warc
from swipewatch.session import scratch_scope, materialize_as_table

# Header patterns by ARC version. Old crawlers left spaces in URLs and content types, so the date anchors the match.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>.+?) (?P<ip_address>\S+) (?P<date>\d{12}|\d{14}) (?P<content_type>.*?) "
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + r"(?P<length>\d+)", re.ASCII),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + r"(?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ (?P<length>\d+)",
        re.ASCII,
    ),
}
_RECORD_SCHEMA = """arc_version int, url string, ip_address string, captured_at timestamp, content_type string,
    result_code string, checksum string, location string, http_headers binary, payload binary"""

# RFC 4122 URL namespace for name-based UUIDs.
_URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Parse ARC files (``path``, ``content``) into one row per capture. Header fields set to ``-`` become null.

    Each version block sets the format of the header lines that follow, so concatenated files are supported. See
    ``parse_archives`` for how null, empty and corrupt files are handled.
    """
    return parse_archives(archives_df, _parse_records, _RECORD_SCHEMA)


def to_warc_records(captures_df: DataFrame) -> DataFrame:
    """Convert the valid rows from ``read_arc`` to WARC records.

    ``record_id`` is a deterministic version 5 UUID derived from the file path, record number and payload digest.
    Captures with HTTP headers become ``response`` records; the rest become ``resource`` records of their declared type.
    """
    uuid_name = "concat_ws('#', archive, string(record_no), payload_digest)"
    record_id = let(
        hashed=f"sha1(concat(X'{_URL_NAMESPACE}', binary({uuid_name})))",
        variant="substr('89ab', int(conv(substr(hashed, 17, 1), 16, 10)) % 4 + 1, 1)",
        result="""concat('urn:uuid:', substr(hashed, 1, 8), '-', substr(hashed, 9, 4), '-5', substr(hashed, 14, 3),
            '-', variant, substr(hashed, 18, 3), '-', substr(hashed, 21, 12))""",
    )
    hashed_df = captures_df.filter("error IS NULL").withColumn(
        "payload_digest", F.sha1("payload")
    )
    return hashed_df.selectExpr(
        f"{record_id} AS record_id",
        "if(length(http_headers) > 0, 'response', 'resource') AS record_type",
        "url",
        "ip_address",
        "captured_at",
        "if(length(http_headers) > 0, 'application/http; msgtype=response', content_type) AS content_type",
        "payload_digest",
        "http_headers",
        "payload",
    )


def convert_arc(
    archives_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    strict: bool = True,
) -> int:
    """Convert ARC files to WARC files in the new directory ``path``, and return the number of corrupt files.

    Duplicate payloads become revisit records; see ``deduplicate_payloads`` for ``min_revisit_bytes``, ``precedence``,
    tie-breaking and null handling. With ``strict``, a corrupt file raises an error before any output is written;
    otherwise its valid records are converted. Payloads may be empty or of any length, and empty input produces a
    directory with no records. Duplicate captures remain separate records, even if an input path appears twice,
    which is the only case where record IDs differ between runs.
    """
    with scratch_scope(archives_df.sparkSession):
        captures_df = materialize_as_table(read_arc(archives_df), "captures")
        corrupt_count, sample_error, has_duplicate_paths = (
            captures_df.filter("record_no = 0 OR error IS NOT NULL")
            .selectExpr(
                "count(error)",
                "min(concat(coalesce(archive, ''), ': ', error))",
                "count_if(record_no = 0) > count(DISTINCT struct(archive))",
            )
            .first()
        )
        if corrupt_count and strict:
            raise ValueError(
                f"{corrupt_count} ARC files are damaged, such as {sample_error}"
            )
        if has_duplicate_paths:
            unique_archive_expr = "concat_ws('#', archive, _metadata.file_name, string(_metadata.row_index))"
            captures_df = captures_df.withColumn("archive", F.expr(unique_archive_expr))
        write_warc(
            deduplicate_payloads(
                to_warc_records(captures_df), min_revisit_bytes, precedence
            ),
            path,
        )
        return corrupt_count


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = None
    while line := read_nonblank_line(stream):
        text = _decode_line(line)
        if text.startswith("filedesc://"):
            raw_version = read_block(stream, text.rpartition(" ")[2]).partition(b" ")[0]
            if (
                not raw_version.isdigit()
                or (version := int(raw_version)) not in _HEADER_PATTERNS
            ):
                raise ValueError(f"Unknown ARC version: {raw_version[:40]!r}")
        elif version is None:
            raise ValueError("The file does not begin with an ARC version block")
        elif header := _HEADER_PATTERNS[version].fullmatch(text):
            fields = {
                name: value
                for name, value in header.groupdict().items()
                if value not in ("", "-")
            }
            captured_at = datetime.fromisoformat(
                f"{header['date'][:8]}T{header['date'][8:]}"
            ).replace(tzinfo=UTC)
            block = read_block(stream, header["length"])
            yield {
                **fields,
                "arc_version": version,
                "captured_at": captured_at,
                **split_http(block),
            }
        else:
            raise ValueError(f"Bad version {version} header line: {text[:200]!r}")


def _decode_line(line: bytes) -> str:
    """Decode as UTF-8, falling back to Latin-1, which accepts any byte. ARC does not specify an encoding."""
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")
