"""Test data builders and assertions with floating-point tolerance."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.models.bundle import Bundle
from swipewatch.models.linear import LinearModel
from swipewatch.schema import FEATURE_NAMES, FEATURES, get_required_fields
from swipewatch.sources.tables import SCHEMAS, stream_parquet

START = datetime(2026, 3, 8, tzinfo=UTC)


def timestamp_at(**offset):
    """Return ``START`` plus the offset. ``START`` is midnight UTC on the day the test session's time zone enters DST."""
    return START + timedelta(**offset)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples.

    ``schema`` is a DDL string or the name of an input table. Missing fields are null.
    """
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_transaction(txn_id, class_label=0, **features):
    return {
        "txn_id": txn_id,
        **dict.fromkeys(FEATURES, 0.0),
        "amount": 10.0,
        "class_label": class_label,
        **features,
    }


def payload(without=(), **features):
    values = {**dict.fromkeys(FEATURE_NAMES, 0.0), "Amount": 10.0, **features}
    return json.dumps(
        {name: value for name, value in values.items() if name not in without}
    )


def make_csv_text(*rows, names=get_required_fields()):
    """Build CSV text with a header and one row per dict. Missing values default to 0."""
    return "".join(
        f"{','.join(cells)}\n"
        for cells in [names, *([row.get(n, "0") for n in names] for row in rows)]
    )


def make_log_row(request_id, logged_at, status="success", **fields):
    defaults = {
        "replica_name": "a",
        "endpoint": "/predict",
        "predicted_class": 0,
        "model_version": "1",
    }
    return {
        "request_id": str(request_id),
        "logged_at": logged_at,
        "status": status,
        **defaults,
        **fields,
    }


def make_linear_bundle(
    version="1", threshold=0.5, intercept=0.0, trained_at=START, **weights
):
    n_features = len(FEATURES)
    model = LinearModel(
        intercept,
        [0.0] * n_features,
        [1.0] * n_features,
        [weights.get(column, 0.0) for column in FEATURES],
    )
    return Bundle(
        model, threshold, "test-model", "logistic_regression", version, trained_at
    )


class FileStreamSource:
    """A file-based streaming source for an input table. Each ``deliver`` call appends one Parquet file."""

    def __init__(self, spark, directory, table):
        self._spark = spark
        self._table = table
        self.path = f"{directory}/{table}"

    def deliver(self, rows):
        """Append the rows and return a streaming DataFrame over the source directory."""
        make_df(self._spark, self._table, rows).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return stream_parquet(self._spark, self.path, SCHEMAS[self._table])


def force_batch_replay(directory, only=None):
    """Simulate a crash before commit so that each stream checkpointed under ``directory`` replays its last batch.

    If ``only`` is set, skip streams whose last committed batch has a different ID.
    """
    for commits_dir in Path(directory).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        if only in (None, last_batch_id):
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_rows(result):
    """Collect a Spark DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(_ensure_utc, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _ensure_utc(value):
    return (
        value.replace(tzinfo=UTC)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _sort_key(row):
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames, Arrow tables or lists of tuples match within tolerance, ignoring row order."""
    actual, expected = (
        sorted(r if isinstance(r, list) else collect_rows(r), key=_sort_key)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def roc_auc(labels, scores):
    """Compute ROC AUC by comparing all positive-negative pairs. Return None if either class is missing."""
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def average_precision(labels, scores):
    """Compute average precision by brute force. Return None if there are no positive labels."""
    labels, scores = np.array(labels), np.array(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else None
