"""Queries for validating, profiling and preparing training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs import datasets
from swipewatch.models.catalog import Catalog
from swipewatch.operators import (
    deliveries,
    features,
    fingerprints,
    profiling,
    sampling,
    synthetic,
    validation,
)
from swipewatch.plans.inputs import read_clean_transactions
from swipewatch.schema import FEATURES, LABEL, TXN_ID
from swipewatch.session import repartition_if_small, new_workspace_path
from swipewatch.sources.datasets import read_dataset
from swipewatch.sources.tables import read_table, get_table_path

_PREVIEW_ROW_COUNT = 100
_ROWS_PER_SYNTHETIC_FRAUD = 25


def validate_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file and return its first error, or its row and fraud counts."""
    return deliveries.validate_deliveries(
        repartition_if_small(read_table(spark, data_dir, "dataset_files"))
    )


def ingest_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid files into a typed table, quarantine invalid files, and return the table."""
    files_df = repartition_if_small(read_table(spark, data_dir, "dataset_files"))
    return datasets.ingest_deliveries(
        files_df, new_workspace_path(spark, "deliveries")
    ).accepted


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each delivered file and flag changes, so unchanged files do not trigger retraining."""
    return fingerprints.file_fingerprints(read_table(spark, data_dir, "dataset_files"))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in the training table and flag the rule that would reject it."""
    return validation.build_validation_report(
        read_dataset(spark, get_table_path(data_dir, "transactions"))
    )


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and invalid training rows separately, and return each invalid row's first error."""
    transactions_df = read_dataset(spark, get_table_path(data_dir, "transactions"))
    result = datasets.quarantine_transactions(
        transactions_df, new_workspace_path(spark, "transactions")
    )
    return result.quarantined.select(TXN_ID, "reason", "bad_column")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and class imbalance of the training table."""
    return profiling.profile_dataset(read_table(spark, data_dir, "transactions"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value count, range, mean and standard deviation of each training feature."""
    return profiling.profile_features(read_table(spark, data_dir, "transactions"))


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 transactions in file order, as read by a row-limited training run or replay."""
    preview_df = sampling.numbered_first_rows(
        read_table(spark, data_dir, "transactions"), _PREVIEW_ROW_COUNT
    )
    return preview_df.selectExpr(TXN_ID, "row_no", *FEATURES, LABEL)


def synthetic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic dataset with the real dataset's row count, write it as CSV, and read it back."""
    row_count = read_table(spark, data_dir, "transactions").count()
    synthetic_df = synthetic.generate_transactions(
        spark, row_count, row_count // _ROWS_PER_SYNTHETIC_FRAUD
    )
    return datasets.export_dataset(
        synthetic_df, new_workspace_path(spark, "synthetic")
    ).selectExpr("bigint(time_s) AS row_no", "*")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean transactions to a 64/16/20 train/validation/test split with exact per-class quotas."""
    return sampling.stratified_split(read_clean_transactions(spark, data_dir)).select(
        TXN_ID, LABEL, "split_name"
    )


def split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three splits as CSV and reconcile the files with their source."""
    clean_df = read_clean_transactions(spark, data_dir)
    exported_splits = datasets.export_splits(
        repartition_if_small(sampling.stratified_split(clean_df)),
        new_workspace_path(spark, "splits"),
    )
    return datasets.reconcile_splits(exported_splits, clean_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize Time and Amount for all transactions using a scaler fitted on the clean rows."""
    transactions_df = read_table(spark, data_dir, "transactions")
    scaler = features.summarize(validation.filter_clean_rows(transactions_df)).scaler
    return features.with_scaled(transactions_df, scaler).select(
        TXN_ID, "scaled_time", "scaled_amount"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for each scorable transaction using the latest linear model's scaler."""
    scaler = Catalog.read(spark, data_dir).newest_linear().model.scaler
    scorable_df = validation.filter_scorable_rows(
        read_table(spark, data_dir, "transactions")
    )
    return features.with_feature_vector(scorable_df, scaler).select(
        TXN_ID, "feature_vector", LABEL
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each clean transaction so that both classes have the same total weight."""
    return features.with_class_weight(read_clean_transactions(spark, data_dir)).select(
        TXN_ID, LABEL, "class_weight"
    )
