"""Training data jobs: ingest deliveries, quarantine invalid rows, and export or publish datasets."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipewatch.operators.deliveries import parse_delivery_lines
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.messages import encode_transactions
from swipewatch.operators.sampling import first_rows
from swipewatch.operators.validation import (
    select_training_columns,
    cast_features,
    with_first_violation,
)
from swipewatch.schema import FEATURES, LABEL, TXN_ID
from swipewatch.session import repartition_if_small
from swipewatch.sources.channels import Channel
from swipewatch.sources.datasets import (
    read_dataset,
    with_column_names,
    with_header_names,
)
from swipewatch.sources.stored import CommitLog, StoredTable

_EXPORT_HISTORY = "_exports"


class QuarantineResult(NamedTuple):
    """A job's accepted and quarantined records, as read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest_deliveries(deliveries: DataFrame, path: str) -> QuarantineResult:
    """Load rows from valid CSV deliveries into a typed table, and quarantine invalid files with their error.

    Accepted and quarantined data are ``outcome`` partitions of a single write, so each file is parsed once and goes to
    exactly one partition. Previously ingested files are skipped. Returns all records stored so far.
    """
    table = StoredTable(deliveries.sparkSession, path, partition_by=["outcome"])
    outcome = "CASE WHEN error IS NOT NULL THEN 'quarantined' WHEN line_no IS NULL THEN 'empty' ELSE 'accepted' END"
    if table.exists():
        ingested_files = (
            table.read().filter("line_no = 1 OR line_no IS NULL").select("file_id")
        )
        deliveries = deliveries.join(ingested_files, "file_id", "left_anti")
    table.append(with_sql_columns(parse_delivery_lines(deliveries), outcome=outcome))
    stored_df = table.read()
    return QuarantineResult(
        stored_df.filter("outcome = 'accepted'").drop("outcome", "error", "rejected"),
        stored_df.filter("outcome = 'quarantined'").select("rejected.*", "error"),
    )


def quarantine_transactions(transactions: DataFrame, path: str) -> QuarantineResult:
    """Store valid rows, and quarantine invalid rows unchanged with their ``reason`` and ``bad_column``.

    Both are ``outcome`` partitions of a single write, which overwrites any previous output.
    """
    table = StoredTable(transactions.sparkSession, path, partition_by=["outcome"])
    validated_df = with_sql_columns(
        with_first_violation(transactions),
        outcome="if(reason IS NULL, 'accepted', 'quarantined')",
    )
    stored_df = table.replace(validated_df)
    return QuarantineResult(
        select_training_columns(stored_df.filter("outcome = 'accepted'")),
        stored_df.filter("outcome = 'quarantined'").drop("outcome"),
    )


def export_dataset(transactions: DataFrame, path: str) -> DataFrame:
    """Export features and labels as CSV with the standard header, replacing any prior export, and read them back."""
    return _export(transactions.select(*FEATURES, LABEL), str(path))


def export_splits(split_df: DataFrame, path: str) -> DataFrame:
    """Export unscaled rows and their ids as CSV partitioned by ``split_name``, replacing any prior export."""
    return _export(
        split_df.select(TXN_ID, *FEATURES, LABEL, "split_name"), str(path), "split_name"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at ``path`` using the schema it was written with."""
    commit_log = CommitLog(spark, f"{path}/{_EXPORT_HISTORY}")
    if (latest_commit := commit_log.last()) is None:
        raise FileNotFoundError(f"No export at {path}")
    schema = StructType.fromJson(json.loads(commit_log.note(latest_commit)))
    return with_column_names(spark.read.csv(str(path), schema, header=True))


def _export(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a CSV export to a staging directory, then move it into ``path``.

    External tools read ``path``, so previous exports are archived in a hidden directory that readers ignore.
    """
    commit_log = CommitLog(df.sparkSession, f"{path}/{_EXPORT_HISTORY}")
    export_df = with_header_names(df)
    fs = commit_log.files

    def list_visible_entries(directory: str) -> list[str]:
        return [name for name in fs.names(directory) if not name.startswith("_")]

    def replace_contents(staging_dir: str) -> None:
        export_df.write.save(
            staging_dir, "csv", partitionBy=partition_by or None, header=True
        )
        for name in list_visible_entries(path):
            fs.move(f"{path}/{name}", f"{staging_dir}/_replaced/{name}")
        for name in list_visible_entries(staging_dir):
            fs.move(f"{staging_dir}/{name}", f"{path}/{name}")

    if list_visible_entries(path) and _EXPORT_HISTORY not in fs.names(path):
        raise FileExistsError(f"{path} holds files that are not an earlier export.")
    commit_log.add(replace_contents, export_df.schema.json())
    return read_export(df.sparkSession, path)


def reconcile_splits(exported_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count exported rows, distinct ids and rows that differ from the source, per split and class.

    Rows are compared by a 64-bit hash, so the join shuffles a tenth of the bytes.
    """
    row_hash = f"xxhash64({', '.join(FEATURES)}, {LABEL})"
    exported_hashes = exported_df.selectExpr(
        TXN_ID, "split_name", LABEL, f"{row_hash} AS digest"
    )
    return aggregate(
        exported_hashes.join(
            source_df.selectExpr(TXN_ID, f"{row_hash} AS source_digest"), TXN_ID, "left"
        ),
        ["split_name", LABEL],
        "count(*) AS n_rows",
        f"count(DISTINCT {TXN_ID}) AS n_distinct_ids",
        "count_if(digest IS DISTINCT FROM source_digest) AS n_changed",
    )


def publish_transactions(
    spark: SparkSession, data_path: str, destination: Channel, limit: int | None = None
) -> int:
    """Publish a dataset's rows, or its first ``limit`` rows, as messages. Returns the number published."""
    transactions = first_rows(
        cast_features(read_dataset(spark, data_path), labelled=False), limit
    )
    destination.write(encode_transactions(repartition_if_small(transactions)))
    return transactions.count()
