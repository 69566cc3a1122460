"""Input tables, stored as Parquet files or directories named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipewatch.schema import FEATURES
from swipewatch.session import underutilizes_cores
from swipewatch.sources.files import HadoopFileSystem

RUN_METRICS = tuple(
    f"{split}_{metric}"
    for split in ("validation", "test")
    for metric in ("precision", "recall", "f1", "roc_auc", "pr_auc")
)

SCHEMAS = {
    "transactions": f"txn_id bigint, {', '.join(f'{column} double' for column in FEATURES)}, class_label int",
    "dataset_files": "file_id bigint, file_path string, delivered_at timestamp, csv_text string",
    "txn_messages": "message_id bigint, produced_at timestamp, payload string",
    "api_requests": "request_no bigint, received_at timestamp, replica_name string, payload string",
    "api_log": """request_id string, logged_at timestamp, replica_name string, endpoint string, status string,
        latency_seconds double, predicted_class int, fraud_probability double, model_version string,
        reason string, error_type string""",
    "fraud_labels": "label_id bigint, request_id string, labelled_at timestamp, class_label int",
    "candidate_scores": """trial_id bigint, model_type string, split_name string, example_id bigint,
        class_label int, score double""",
    "training_runs": f"""training_id bigint, model_type string, model_name string, run_id string,
        trained_at timestamp, dataset_fingerprint string, threshold double,
        {", ".join(f"{metric} double" for metric in RUN_METRICS)},
        params array<struct<param_name: string, param_value: string>>""",
    "model_bundles": """model_version string, model_name string, model_type string, threshold double,
        feature_columns array<string>, run_id string, dataset_fingerprint string, trained_at timestamp,
        intercept double, centers array<double>, scales array<double>, weights array<double>""",
    "forest_nodes": """model_version string, tree_no bigint, node_no bigint, feature string, split_value double,
        left_no bigint, right_no bigint, fraud_share double""",
    "drift_baseline": "feature string, ref_mean double, ref_std double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest file first. A single file produces one micro-batch."""
    reader = spark.readStream.schema(schema)
    path = str(path)
    if not HadoopFileSystem(spark).is_file(path):
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(path)
    # The file source requires a directory or a glob, so use a glob that matches only this file.
    parent_dir, _, file_name = path.rpartition("/")
    stream_df = reader.parquet(f"{parent_dir or '.'}/{{{file_name}}}")
    # Parsing payloads costs far more than a shuffle, so repartition to use the cores one small file would leave idle.
    if "payload" in stream_df.columns and underutilizes_cores(
        spark.read.schema(schema).parquet(path)
    ):
        return stream_df.repartition(spark.sparkContext.defaultParallelism)
    return stream_df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream."""
    return stream_parquet(
        spark,
        get_table_path(data_dir, table_name),
        SCHEMAS[table_name],
        files_per_batch,
    )
