"""Tests for ARC and WARC reading and conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from swipewatch.llm.arc import convert_arc, read_arc
from swipewatch.llm.archives import read_archives
from swipewatch.llm.warc import read_warc
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

FILE_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
CAPTURE_TIME = datetime(1999, 12, 31, 12, tzinfo=UTC)


def record(version, url, block, date="19991231120000", content_type="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode(
            "latin-1"
        )
        + block
        + b"\n"
    )


def build_arc_file(version, *captures, pack=bytes):
    file_header = record(
        version,
        "filedesc://old.arc",
        b"%d 0 test\nURL and the other fields\n" % version,
    )
    return b"".join(
        map(pack, [file_header, *(record(version, *capture) for capture in captures)])
    )


def convert_archives(spark, output_dir, files, **options):
    convert_arc(
        corpora.with_conflicting_columns(make_df(spark, FILE_SCHEMA, files)),
        output_dir,
        **options,
    )
    return read_warc(read_archives(spark, output_dir))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_read_arc_parses_v1_and_v2_headers(spark, pack):
    record_like_payload = (
        record(1, "http://inner.example/", b"no record") + b"\r\n\r\n\x00\xff"
    )
    v1_file = build_arc_file(
        1,
        (
            "http://a.example/caf\xe9 menu",
            HTTP_HEADERS + record_like_payload,
            "199912311200",
            "text/html; charset=x",
        ),
        pack=pack,
    )
    v2_file = build_arc_file(
        2, ("dns:b.example", b"192.0.2.8"), ("http://c.example/", b""), pack=pack
    )
    captures_df = read_arc(
        make_df(
            spark,
            FILE_SCHEMA,
            [("both", v1_file + v2_file), ("empty", b""), (None, None)],
        )
    )
    assert_same_rows(
        captures_df.select(
            "record_no",
            "arc_version",
            "url",
            "captured_at",
            "content_type",
            "result_code",
            "payload",
            "error",
        ),
        [
            (
                0,
                1,
                "http://a.example/café menu",
                CAPTURE_TIME,
                "text/html; charset=x",
                None,
                record_like_payload,
                None,
            ),
            (
                1,
                2,
                "dns:b.example",
                CAPTURE_TIME,
                "text/html",
                "200",
                b"192.0.2.8",
                None,
            ),
            (2, 2, "http://c.example/", CAPTURE_TIME, "text/html", "200", b"", None),
        ],
    )


def test_writes_standard_warc_record(spark, tmp_path):
    convert_archives(
        spark,
        tmp_path / "out",
        [
            (
                "old.arc",
                build_arc_file(1, ("http://a.example/x y", HTTP_HEADERS + b"hello")),
            )
        ],
    )
    payload_digest, block_digest = (
        base64.b32encode(hashlib.sha1(part).digest()).decode()
        for part in (b"hello", HTTP_HEADERS + b"hello")
    )
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"old.arc#0#{hashlib.sha1(b'hello').hexdigest()}"
    )
    expected_header = (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{record_id.urn}>\r\nWARC-Date: 1999-12-31T12:00:00Z\r\n"
        "WARC-Target-URI: http://a.example/x%20y\r\nWARC-IP-Address: 192.0.2.7\r\n"
        f"WARC-Payload-Digest: sha1:{payload_digest}\r\nWARC-Block-Digest: sha1:{block_digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 49\r\n\r\n"
    )
    compressed = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert (
        zlib.decompress(compressed, wbits=31)
        == expected_header.encode() + HTTP_HEADERS + b"hello\r\n\r\n"
    )


def test_payloads_of_any_type_and_size_round_trip(spark, tmp_path):
    payloads = [b"", bytes(range(256)), b"\r\n\r\nWARC/1.1\r\n", b"long " * 4_000_000]
    captures = [
        (f"http://{i}.example/", HTTP_HEADERS + payload)
        for i, payload in enumerate(payloads)
    ]
    records_df = convert_archives(
        spark,
        tmp_path / "out",
        [(None, build_arc_file(2, *captures, ("ftp://d.example/", b"plain")))],
    )
    expected = [
        *(("response", payload) for payload in payloads),
        ("resource", b"plain"),
    ]
    assert_same_rows(
        records_df.select("record_type", "payload_digest", F.sha1("payload")),
        [
            (record_type, *[hashlib.sha1(payload).hexdigest()] * 2)
            for record_type, payload in expected
        ],
    )


@pytest.mark.parametrize(("precedence", "original"), [(None, "b"), ("url", "c")])
def test_large_duplicate_payloads_become_revisit_records(
    spark, tmp_path, precedence, original
):
    large_block = HTTP_HEADERS + b"x" * 1000
    small_block = HTTP_HEADERS + b"x" * 999
    files = [
        (
            "1",
            build_arc_file(
                1,
                ("a", large_block),
                ("b", large_block, "19970101000000"),
                ("s", small_block),
            ),
        ),
        ("2", build_arc_file(2, ("c", large_block), ("t", small_block))),
    ]
    records_df = convert_archives(
        spark,
        tmp_path / "out",
        files,
        precedence=F.col(precedence) if precedence else None,
    )
    rows_by_url = {row.url: row for row in records_df.collect()}
    assert {
        url for url, row in rows_by_url.items() if row.record_type == "response"
    } == {original, "s", "t"}
    for revisit in (rows_by_url[url] for url in "abc" if url != original):
        assert (revisit.refers_to, revisit.refers_to_url) == (
            rows_by_url[original].record_id,
            original,
        )
        assert revisit.payload_digest == rows_by_url[original].payload_digest
        assert (revisit.http_headers, revisit.payload) == (HTTP_HEADERS, b"")


def test_duplicate_input_files_get_distinct_record_ids(spark, tmp_path):
    records = convert_archives(
        spark,
        tmp_path / "out",
        [("same", build_arc_file(1, ("a", HTTP_HEADERS + b"x" * 1000)))] * 2,
    ).collect()
    assert len({row.record_id for row in records}) == 2
    assert sorted(row.record_type for row in records) == ["response", "revisit"]


def test_reports_corrupt_files_and_keeps_valid_records(spark, tmp_path):
    valid_file = build_arc_file(1, ("a", b"fine"))
    corrupt_files = [
        valid_file + record(1, "b", b"cut off here")[:-5],
        valid_file + b"no header line\n",
        valid_file + record(1, "b", b"", "19991332120000"),
        gzip.compress(valid_file)
        + gzip.compress(record(1, "b", corpora.generate_text(0, 99).encode()))[:-40],
        build_arc_file(3),
        b"no archive",
    ]
    files = [(str(i), content) for i, content in enumerate(corrupt_files)]
    with pytest.raises(ValueError, match="6 ARC files are damaged"):
        convert_archives(spark, tmp_path / "out", files)
    assert [
        row.url
        for row in convert_archives(
            spark, tmp_path / "out", files, strict=False
        ).collect()
    ] == ["a"] * 4


def test_block_digest_mismatch_is_reported_as_error(spark):
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 3\r\n\r\n"
        % digest
    )
    records_df = read_warc(
        make_df(
            spark,
            FILE_SCHEMA,
            [("f", header + b"abc\r\n\r\n" + header + b"abd\r\n\r\n")],
        )
    )
    assert_same_rows(
        records_df.selectExpr("record_type", "error IS NULL"),
        [("resource", True), (None, False)],
    )


def test_empty_input(spark, tmp_path):
    assert convert_archives(spark, tmp_path / "out", []).collect() == []
