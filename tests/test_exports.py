"""Tests for exporting datasets and reading files produced by external tools."""

import hashlib

import pytest

from swipewatch.jobs.datasets import export_splits
from swipewatch.sources import datasets
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_df,
    get_executed_plan,
    make_transaction,
)


def make_splits_df(spark, *split_names):
    transactions_df = make_df(
        spark,
        "transactions",
        [make_transaction(txn_id) for txn_id in range(len(split_names))],
    )
    return transactions_df.selectExpr(
        "*", f"array{split_names}[int(txn_id)] AS split_name"
    )


def test_csv_reader_sees_only_latest_export(spark, tmp_path):
    export_splits(make_splits_df(spark, "train", "test", "validation"), tmp_path)
    export_splits(make_splits_df(spark, "test", "train"), tmp_path)
    exported_df = spark.read.csv(str(tmp_path), header=True).select(
        "txn_id", "split_name"
    )
    assert_same_rows(exported_df, [("0", "test"), ("1", "train")])


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_splits(make_splits_df(spark, "train", "test"), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_assigns_row_numbers_without_shuffle(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        make_csv_text(*({"Time": str(n)} for n in range(1, 9)))
    )
    spark.range(1, 9, 1, 3).selectExpr("double(id) AS Time").write.parquet(
        f"{tmp_path}/table"
    )
    for name in ("data.csv", "table"):
        numbered_df = datasets.read_dataset(spark, tmp_path / name)
        assert "partitioning" not in get_executed_plan(numbered_df)
        assert_same_rows(
            numbered_df.select("txn_id", "time_s"), [(n, n) for n in range(1, 9)]
        )


def test_reads_java_specific_numeric_literals_as_strings(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        make_csv_text({"V1": "1.5d"}, {"V2": "0x1p3"}, {})
    )
    assert [
        name
        for name, dtype in datasets.read_dataset(spark, tmp_path).dtypes
        if dtype == "string"
    ] == ["v1", "v2"]


def test_header_only_file_has_no_rows(spark, tmp_path):
    (tmp_path / "data.csv").write_text(make_csv_text())
    assert datasets.read_dataset(spark, tmp_path).collect() == []


def test_computes_digests_for_small_and_large_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(datasets, "_WHOLE_FILE_BYTES", 10)
    contents = {"small.csv": b"a", "a large one.csv": b"b" * 100}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        (len(content), hashlib.sha256(content).hexdigest())
        for content in contents.values()
    ]
    assert_same_rows(
        datasets.compute_source_digests(spark, tmp_path).drop("file_path"), expected
    )
