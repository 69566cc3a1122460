"""Tests for validating typed tables and reading datasets from files."""

import math
import re

import pytest
from pyspark.sql import functions as F

from swipewatch.jobs.datasets import quarantine_transactions
from swipewatch.operators import profiling, validation
from swipewatch.schema import FEATURES, get_required_fields
from swipewatch.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_csv_text,
    make_df,
    collect_rows,
    make_transaction,
)


def table(spark, *rows):
    return make_df(
        spark,
        "transactions",
        [make_transaction(txn_id, **row) for txn_id, row in enumerate(rows, start=1)],
    )


def assert_validation_fails(df, message, **options):
    with pytest.raises(validation.InvalidDataset, match=f"^{re.escape(message)}$"):
        validation.require_valid(df, **options)


def test_accepts_valid_tables_with_mixed_numeric_types(spark):
    valid_df = table(
        spark, {}, {"amount": 0.0, "class_label": 1, "v1": 1e308, "v2": 1e308}
    )
    dtypes = {
        "v3": "int",
        "v4": "boolean",
        "v5": "decimal(9, 2)",
        "class_label": "boolean",
    }
    validation.require_valid(
        valid_df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
        )
    )
    validation.require_valid(
        valid_df.drop("class_label", "txn_id").withColumn("memo", F.lit(None)),
        labelled=False,
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([{"v1": math.inf}, {"v2": math.nan}], "Dataset contains missing values."),
        ([{"class_label": None}], "Dataset contains missing values."),
        ([{"amount": -1.0}, {"v28": -math.inf}], "Dataset contains non-finite values."),
        ([{"class_label": 2}, {"amount": -1.0}], "Amount must be non-negative."),
        ([{"class_label": -1}], "Class must contain only 0 and 1."),
    ],
)
def test_validation_fails_on_first_violated_rule(spark, rows, message):
    assert_validation_fails(table(spark, *rows), message)


def test_schema_errors_list_column_names(spark):
    valid_df = table(spark, {})
    assert_validation_fails(
        valid_df.drop("v2", "class_label"), "Missing required columns: ['V2', 'Class']"
    )
    assert_validation_fails(
        valid_df.withColumn("v2", F.lit("1.5")), "Columns must be numeric: ['V2']"
    )
    assert_validation_fails(
        table(spark, {"v1": math.nan}).withColumn("v2", F.lit("x")),
        "Dataset contains missing values.",
    )


def test_labels_are_truncated_before_validation(spark):
    labelled_df = table(
        spark, *({"v1": label} for label in (1.9, -0.5, 2.0, -1.0))
    ).withColumn("class_label", F.col("v1"))
    assert_same_rows(
        validation.filter_clean_rows(labelled_df).select("txn_id", "class_label"),
        [(1, 1), (2, 0)],
    )


def test_report_counts_row_under_every_violated_rule(spark):
    df = table(
        spark,
        {},
        {"v1": math.inf, "amount": -math.inf, "class_label": 7},
        {"amount": -1.0},
    )
    assert_same_rows(
        validation.build_validation_report(df).drop("message"),
        [
            (1, 0, 0, None, False),
            (2, 1, 2, 2, True),
            (3, 2, 2, 2, False),
            (4, 1, 1, 2, False),
        ],
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, tmp_path):
    df = table(
        spark,
        {},
        {},
        {"v1": math.inf, "v9": None, "v10": math.nan},
        {"amount": -1.0, "class_label": 2},
    )
    quarantine_transactions(df.limit(1), tmp_path)
    result = quarantine_transactions(df, tmp_path)
    assert_same_rows(
        result.quarantined.select("txn_id", "bad_column"), [(3, "V9"), (4, "Amount")]
    )
    assert_same_rows(result.accepted.union(result.quarantined.select(df.columns)), df)


def test_profiling_handles_empty_table(spark):
    empty_df = table(spark)
    assert collect_rows(profiling.profile_dataset(empty_df)) == [(0, 0, 0, 0, 0, None)]
    assert collect_rows(profiling.profile_features(empty_df).drop("feature")) == [
        (0, 0, 0, *[None] * 4)
    ] * len(FEATURES)
    assert (
        collect_rows(
            validation.build_validation_report(empty_df).select(
                "failing_cells", "is_verdict"
            )
        )
        == [(0, False)] * 4
    )


def test_csv_rows_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    columns = ("Memo", *get_required_fields()[::-1])
    (tmp_path / "a.csv").write_text(
        make_csv_text(*({"Time": str(n)} for n in range(1, 51)), names=columns)
    )
    (tmp_path / "b.csv").write_text(
        make_csv_text(*({"Time": str(n)} for n in range(51, 301)), names=columns)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert_same_rows(
            read_dataset(spark, tmp_path).select("txn_id", "time_s"),
            [(n, n) for n in range(1, 301)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (
            make_csv_text({}).replace("V2,", "v2,").replace("Amount", "amount"),
            "Missing required columns: ['V2', 'Amount']",
        ),
        (
            make_csv_text({"V1": "word"}, {"V1": "NA"}),
            "Dataset contains missing values.",
        ),
        (make_csv_text({"V1": "word"}, {}), "Columns must be numeric: ['V1']"),
        (make_csv_text({"V1": "inf"}), "Dataset contains non-finite values."),
        (
            make_csv_text({"V1": " 1.5 ", "V2": "-Infinity"}),
            "Dataset contains non-finite values.",
        ),
        (make_csv_text({"V1": "NULL"}), "Dataset contains missing values."),
        ("other\n1\n", f"Missing required columns: {list(get_required_fields())}"),
    ],
    ids=[
        "header",
        "gap",
        "word",
        "infinity",
        "other infinity",
        "other gap",
        "other file",
    ],
)
def test_invalid_csv_files_raise_same_errors_as_tables(spark, tmp_path, text, message):
    (tmp_path / "data.csv").write_text(text)
    assert_validation_fails(read_dataset(spark, tmp_path / "data.csv"), message)
