"""Test dataset splitting, feature scaling and synthetic training data."""

import math
import random

import numpy as np
import pytest

from swipewatch.jobs.datasets import export_splits, reconcile_splits
from swipewatch.operators import features
from swipewatch.operators.drift import compute_baseline_statistics
from swipewatch.operators.grouping import with_sql_columns
from swipewatch.operators.synthetic import generate_transactions
from swipewatch.plans import datasets, datasets_sql
from swipewatch.schema import FEATURE_NAMES
from swipewatch.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_rows,
    make_transaction,
)


def make_labelled_df(spark, row_count, fraud_count):
    return spark.range(row_count).selectExpr(
        "id * 7 AS txn_id", f"int(id < {fraud_count}) AS class_label"
    )


def test_stratified_split_sizes_match_sql(spark, data_dir):
    sizes_df = (
        datasets.stratified_split(spark, data_dir)
        .groupBy("split_name", "class_label")
        .count()
    )
    expected_sql = f"SELECT split_name, class_label, n_rows AS count FROM ({datasets_sql.SPLIT_SIZES})"
    assert_matches_sql(sizes_df, expected_sql, data_dir)


def test_scaler_uses_population_stddev_and_baseline_uses_sample_stddev(spark):
    train_df = make_df(
        spark,
        "transactions",
        [make_transaction(n, time_s=float(n), amount=0.1) for n in (1, 2, 3)],
    )
    holdout_df = make_df(
        spark,
        "transactions",
        [
            make_transaction(4, time_s=math.inf, amount=-0.9),
            make_transaction(5, time_s=None),
        ],
    )
    scaled_df = features.with_scaled(
        train_df.union(holdout_df), features.summarize(train_df).scaler
    )
    assert_same_rows(
        scaled_df.select("txn_id", "scaled_time", "scaled_amount"),
        [
            (1, -(1.5**0.5), 0.0),
            (2, 0.0, 0.0),
            (3, 1.5**0.5, 0.0),
            (4, None, -1.0),
            (5, None, 9.9),
        ],
    )
    assert collect_rows(compute_baseline_statistics(train_df, ["Time"])) == [
        ("Time", 2.0, 1.0)
    ]
    assert (
        features.with_scaled(train_df, features.summarize(train_df.limit(0)).scaler)
        .first()
        .scaled_time
        is None
    )


def test_export_overwrites_previous_splits_and_reconciliation_detects_changes(
    spark, tmp_path
):
    transactions_df = make_df(
        spark, "transactions", [make_transaction(n, n % 2, v1=n / 7) for n in range(6)]
    )
    export_splits(
        with_sql_columns(transactions_df, split_name="'validation'"), tmp_path
    )
    exported_df = export_splits(
        with_sql_columns(transactions_df, split_name="if(txn_id < 4, 'train', 'test')"),
        tmp_path,
    )
    modified_df = with_sql_columns(
        transactions_df.filter("txn_id != 5"), v1="if(txn_id = 2, v1 + 1e-16D, v1)"
    )
    assert_same_rows(
        reconcile_splits(exported_df, modified_df),
        [
            ("train", 0, 2, 2, 1),
            ("train", 1, 2, 2, 0),
            ("test", 0, 1, 1, 0),
            ("test", 1, 1, 1, 1),
        ],
    )
    assert spark.read.csv(f"{tmp_path}/split_name=test", header=True).columns == [
        "txn_id",
        *FEATURE_NAMES,
        "Class",
    ]


def test_synthetic_data_has_expected_distributions(spark, data_dir):
    row_count = read_table(spark, data_dir, "transactions").count()
    data = np.array(
        sorted(collect_rows(datasets.synthetic_transactions(spark, data_dir)))
    )
    labels = data[:, -1]
    assert data[:, 0].tolist() == data[:, 1].tolist() == list(range(row_count))
    assert labels.sum() == row_count // 25
    samples = np.column_stack(
        [data[:, 2:5] - 4 * labels[:, None], data[:, 5:30], np.log(data[:, 30]) - 3]
    )
    errors = [samples.mean(0), samples.std(0) - 1, np.corrcoef(samples.T) - np.eye(29)]
    assert max(np.abs(error).max() for error in errors) < 5 / math.sqrt(row_count)


def test_synthetic_data_is_independent_of_partitioning(spark):
    expected = collect_rows(generate_transactions(spark, 50, 2))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        assert collect_rows(generate_transactions(spark, 50, 2)) == expected
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
