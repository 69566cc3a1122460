"""Lineage between requests and the model versions that served them.

The bundles table has one row per saved model. It is broadcast if its estimated size is small enough; otherwise the
join is salted for high-traffic versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.clock import seconds_between
from swipewatch.models.catalog import DEFAULT_MODEL_TYPE
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.joins import lookup_join
from swipewatch.operators.monitoring import IS_SUCCESS, deduplicate_requests
from swipewatch.operators.ordered import collapse_consecutive_runs


def get_model_info(bundles_df: DataFrame) -> DataFrame:
    """Return the metadata of each saved model, including its training run and dataset."""
    return bundles_df.selectExpr(
        "model_version",
        "model_name",
        f"coalesce(model_type, '{DEFAULT_MODEL_TYPE}') AS model_type",
        "threshold",
        "array_size(feature_columns) AS feature_count",
        "run_id",
        "dataset_fingerprint",
        "trained_at",
    )


def build_prediction_lineage(log_df: DataFrame, bundles_df: DataFrame) -> DataFrame:
    """Enrich successful requests with ``get_model_info`` metadata, keeping requests with unknown versions."""
    info_df = get_model_info(bundles_df)
    requests_df = deduplicate_requests(log_df.filter(IS_SUCCESS), "model_version")
    joined_df = lookup_join(
        requests_df,
        info_df.withColumn("is_known", F.lit(True)),
        "model_version",
        "request_id",
        "left",
    )
    return joined_df.selectExpr(
        "request_id",
        "model_version",
        "is_known IS TRUE AS is_known",
        *info_df.columns[1:],
    )


def build_rollout_history(log_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive requests that a replica served with the same model version."""
    is_versioned_success = f"{IS_SUCCESS} AND model_version IS NOT NULL"
    requests_df = deduplicate_requests(
        log_df.filter(is_versioned_success),
        "replica_name",
        "logged_at",
        "model_version",
    )
    return collapse_consecutive_runs(
        requests_df, ["replica_name"], ["logged_at", "request_id"], "model_version"
    ).selectExpr(
        "replica_name",
        "run_no AS stint_no",
        "model_version",
        "first.logged_at AS first_at",
        "last.logged_at AS last_at",
        "n_rows AS n_requests",
    )


def find_model_outages(log_df: DataFrame) -> DataFrame:
    """Find each replica's model outages: runs of consecutive ``model_missing`` responses.

    Any other status implies that a model was loaded, so ``recovered_at`` is the time of the next response, if any.
    """
    requests_df = deduplicate_requests(
        log_df, "replica_name", "logged_at", "status = 'model_missing' AS degraded"
    )
    runs_df = collapse_consecutive_runs(
        requests_df, ["replica_name"], ["logged_at", "request_id"], "degraded"
    )
    # Degraded and healthy runs alternate, so group each outage with the run that follows it.
    outages_df = aggregate(
        runs_df,
        ["replica_name", "run_no + int(degraded) AS recovery_no"],
        "min(first.logged_at) AS first_at",
        "max(last.logged_at) FILTER (WHERE degraded) AS last_at",
        "max(first.logged_at) FILTER (WHERE NOT degraded) AS recovered_at",
        "sum(n_rows) FILTER (WHERE degraded) AS n_refused",
    )
    return outages_df.filter("n_refused > 0").drop("recovery_no")


def summarize_stale_traffic(log_df: DataFrame, bundles_df: DataFrame) -> DataFrame:
    """Count each replica's requests served by current, superseded and unknown models, with the maximum rollout lag."""
    newer_window = Window.orderBy(F.unix_micros("trained_at").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    versions_df = bundles_df.select(
        "model_version",
        "trained_at",
        F.min("trained_at").over(newer_window).alias("superseded_at"),
    )
    requests_df = deduplicate_requests(
        log_df.filter(IS_SUCCESS), "replica_name", "logged_at", "model_version"
    )
    is_stale = "superseded_at <= logged_at"
    return aggregate(
        lookup_join(requests_df, versions_df, "model_version", "request_id", "left"),
        ["replica_name"],
        f"count(trained_at) - count_if({is_stale}) AS n_current",
        f"count_if({is_stale}) AS n_stale",
        "count_if(trained_at IS NULL) AS n_unknown",
        f"max({seconds_between('superseded_at', 'logged_at')}) FILTER (WHERE {is_stale}) AS max_lag_seconds",
    )
