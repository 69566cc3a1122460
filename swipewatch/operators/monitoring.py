"""Service metrics from the request log.

Log delivery is at-least-once, so every metric deduplicates first. Sliding windows are pre-aggregated by 15-second
scrape interval: each row is counted once, and only those counts are replicated across the windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swipewatch.functions.clock import (
    DAY,
    HOUR,
    floor_timestamp,
    add_seconds,
    to_utc_date,
)
from swipewatch.functions.histograms import (
    LATENCY_BOUNDS,
    bucket_labels,
    histogram_quantile,
    cumulative_counts,
    sum_histograms,
)
from swipewatch.functions.sql import (
    lookup_by_key,
    double,
    finite_or_null,
    is_finite,
    text,
)
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ordered import BLOCK_COLUMN, with_preceding_aggregates
from swipewatch.operators.profiling import estimate_quantiles
from swipewatch.schema import LABEL
from swipewatch.session import materialize

SCRAPE_SECONDS = 15
MINUTE, FIVE_MINUTES = 60, 300

# Maps each error status to the error kind it is reported as.
ERROR_KINDS = {
    "validation_error": "validation_error",
    "model_missing": "model_missing",
    "error": "internal_error",
}

IS_SUCCESS = "status = 'success'"
HAS_PREDICTION = f"{IS_SUCCESS} AND predicted_class IN (0, 1)"
LOG_HOUR = f"{floor_timestamp('logged_at', HOUR)} AS hour_start"
LOG_DATE = f"{to_utc_date('logged_at')} AS log_date"

_HAS_LATENCY = f"{IS_SUCCESS} AND {is_finite('latency_seconds')}"
_IS_ERROR = f"status IN {tuple(ERROR_KINDS)}"
_ERROR_KIND = f"{lookup_by_key('status', {status: text(kind) for status, kind in ERROR_KINDS.items()})} AS error_kind"
# A request is first observed by the earliest scrape strictly after it.
_SCRAPE_AT = f"{add_seconds(floor_timestamp('logged_at', SCRAPE_SECONDS), SCRAPE_SECONDS)} AS scrape_at"
# Per-request inputs to the service metrics. Class, probability and latency are null unless the request succeeded.
_MEASUREMENTS = (
    f"{_IS_ERROR} AS failed",
    f"{IS_SUCCESS} AS succeeded",
    f"if({IS_SUCCESS}, predicted_class, NULL) AS decision",
    f"if({IS_SUCCESS}, {finite_or_null('fraud_probability')}, NULL) AS probability",
    f"if({IS_SUCCESS}, {finite_or_null('latency_seconds')}, NULL) AS latency",
)

MERGED_LATENCIES = f"{sum_histograms('counts', LATENCY_BOUNDS)} AS counts"

# Maps each hourly rollup column to (aggregate expression over requests, function for merging partial rollups).
ROLLUP_MEASURES = {
    "n_requests": ("count(*)", "sum"),
    "n_errors": ("count_if(failed)", "sum"),
    "n_success": ("count_if(succeeded)", "sum"),
    "n_alerts": ("count_if(decision = 1)", "sum"),
    "n_probabilities": ("count(probability)", "sum"),
    "probability_sum": ("sum(probability)", "sum"),
    "n_latencies": ("count(latency)", "sum"),
    "latency_sum": ("sum(latency)", "sum"),
    "max_latency": ("max(latency)", "max"),
}


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given SQL expressions, dropping duplicates caused by at-least-once delivery.

    Duplicates are exact copies, so they can be dropped after filtering and projecting, which reduces shuffle size.
    """
    return log_df.selectExpr("request_id", *columns).distinct()


def count_requests(log_df: DataFrame) -> DataFrame:
    """Count requests per endpoint and status."""
    keys = ["endpoint", "status"]
    return aggregate(
        deduplicate_requests(log_df, *keys), keys, "count(*) AS n_requests"
    )


def count_errors(log_df: DataFrame) -> DataFrame:
    """Count failed requests per error kind."""
    return aggregate(
        deduplicate_requests(log_df.filter(_IS_ERROR), _ERROR_KIND),
        ["error_kind"],
        "count(*) AS n_errors",
    )


def summarize_rejections(log_df: DataFrame) -> DataFrame:
    """Summarize rejected requests per day and reason: count, daily share, distinct replicas and time range."""
    rejected_df = deduplicate_requests(
        log_df.filter("status = 'validation_error'"),
        "logged_at",
        "replica_name",
        "coalesce(reason, 'unknown') AS reason",
    )
    # Reasons are free text and may have high cardinality, so join the daily totals instead of using a window.
    reasons_df = materialize(
        aggregate(
            rejected_df,
            [LOG_DATE, "reason"],
            "count(*) AS n_rejected",
            "count(DISTINCT replica_name) AS n_replicas",
            "min(logged_at) AS first_at",
            "max(logged_at) AS last_at",
        )
    )
    daily_totals_df = aggregate(
        reasons_df, ["log_date"], "sum(n_rejected) AS day_total"
    )
    shares_df = with_sql_columns(
        reasons_df.join(daily_totals_df, "log_date"),
        share_of_day="n_rejected / day_total",
    )
    return shares_df.select(
        "log_date",
        "reason",
        "n_rejected",
        "share_of_day",
        "n_replicas",
        "first_at",
        "last_at",
    )


def _with_running_totals(
    counts_df: DataFrame, keys: Sequence[str], time_column: str, **totals: str
) -> DataFrame:
    """Add inclusive running totals. The input has one row per group and timestamp, so daily blocks stay bounded."""
    blocked_df = materialize(
        with_sql_columns(counts_df, **{BLOCK_COLUMN: floor_timestamp(time_column, DAY)})
    )
    preceding_df = with_preceding_aggregates(
        blocked_df, keys, [time_column], sums=totals
    )
    return with_sql_columns(
        preceding_df, **{name: f"{name} + {expr}" for name, expr in totals.items()}
    ).drop(BLOCK_COLUMN)


def count_predicted_classes(log_df: DataFrame) -> DataFrame:
    """Return the cumulative count of each predicted class at every scrape where it increases."""
    classified_df = log_df.filter(f"{IS_SUCCESS} AND predicted_class IS NOT NULL")
    predictions_df = deduplicate_requests(classified_df, "predicted_class", _SCRAPE_AT)
    increments_df = aggregate(
        predictions_df, ["predicted_class", "scrape_at"], "count(*) AS n_new"
    )
    return _with_running_totals(
        increments_df, ["predicted_class"], "scrape_at", n_total="n_new"
    )


def compute_histogram(
    log_df: DataFrame, column: str, bounds: Sequence[float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a cumulative histogram of the finite ``column`` values of successful requests.

    Returns one row per group and bucket, including empty buckets.
    """
    totals_df = aggregate(
        deduplicate_requests(
            log_df.filter(f"{IS_SUCCESS} AND {is_finite(column)}"), *keys, column
        ),
        keys,
        f"{cumulative_counts(column, bounds)} AS counts",
        "count(*) AS total_count",
        f"coalesce(sum({column}), 0D) AS total_sum",
    )
    buckets_expr = f"inline(arrays_zip({bucket_labels(bounds)}, counts)) AS (upper_bound, cumulative_count)"
    return totals_df.selectExpr(*keys, buckets_expr, "total_count", "total_sum")


def _explode_sliding_windows(scrapes_df: DataFrame, window_seconds: int) -> DataFrame:
    """Replicate each scrape row for every sliding window that contains it, identified by ``window_end``."""
    if window_seconds <= 0 or window_seconds % SCRAPE_SECONDS:
        raise ValueError(f"A window must last a multiple of {SCRAPE_SECONDS} seconds.")
    exploded_df = with_sql_columns(
        scrapes_df,
        delay=f"explode(sequence(0, {window_seconds - 1}, {SCRAPE_SECONDS}))",
    )
    return with_sql_columns(exploded_df, window_end=add_seconds("scrape_at", "delay"))


def count_requests_per_scrape(requests_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count new requests per scrape and group as ``n_new``. ``requests_df`` must be deduplicated."""
    return aggregate(requests_df, [_SCRAPE_AT, *keys], "count(*) AS n_new")


def compute_sliding_rate(
    scrapes_df: DataFrame, keys: Sequence[str], window_seconds: int, metric: str
) -> DataFrame:
    """Compute sliding-window ``n_<metric>`` and ``<metric>_per_second`` from ``count_requests_per_scrape`` output."""
    windows_df = aggregate(
        _explode_sliding_windows(scrapes_df, window_seconds),
        ["window_end", *keys],
        f"sum(n_new) AS n_{metric}",
    )
    return windows_df.selectExpr(
        "*", f"n_{metric} / {window_seconds} AS {metric}_per_second"
    )


def compute_request_rate(log_df: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Compute sliding-window requests per second by endpoint and status."""
    keys = ["endpoint", "status"]
    requests_df = deduplicate_requests(log_df, "logged_at", *keys)
    return compute_sliding_rate(
        count_requests_per_scrape(requests_df, keys), keys, window_seconds, "requests"
    )


def compute_sliding_error_rate(
    scrapes_df: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute sliding-window errors per second by error kind from per-status ``count_requests_per_scrape`` output."""
    return compute_sliding_rate(
        scrapes_df.filter(_IS_ERROR).selectExpr("*", _ERROR_KIND),
        ["error_kind"],
        window_seconds,
        "errors",
    )


def compute_error_rate(
    log_df: DataFrame, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute sliding-window errors per second by error kind."""
    errors_df = deduplicate_requests(log_df.filter(_IS_ERROR), "logged_at", "status")
    return compute_sliding_error_rate(
        count_requests_per_scrape(errors_df, ["status"]), window_seconds
    )


def bucket_latencies_per_scrape(requests_df: DataFrame) -> DataFrame:
    """Compute latency histogram ``counts`` for each scrape's new requests. ``requests_df`` must be deduplicated."""
    counts_expr = cumulative_counts("latency_seconds", LATENCY_BOUNDS)
    return aggregate(
        requests_df.filter(_HAS_LATENCY), [_SCRAPE_AT], f"{counts_expr} AS counts"
    )


def compute_sliding_latency(
    scrapes_df: DataFrame, percentile: int = 95, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Interpolate a latency percentile for each sliding window from ``bucket_latencies_per_scrape`` histograms."""
    windows_df = aggregate(
        _explode_sliding_windows(scrapes_df, window_seconds),
        ["window_end"],
        MERGED_LATENCIES,
    )
    quantile_expr = histogram_quantile("counts", LATENCY_BOUNDS, percentile / 100)
    return windows_df.selectExpr(
        "window_end",
        "element_at(counts, -1) AS n_requests",
        f"{quantile_expr} AS p{percentile}_seconds",
    )


def estimate_latency_percentile(
    log_df: DataFrame, percentile: int = 95, window_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Estimate a sliding-window latency percentile for successful requests from histograms, as a dashboard would."""
    requests_df = deduplicate_requests(log_df, "logged_at", "status", "latency_seconds")
    return compute_sliding_latency(
        bucket_latencies_per_scrape(requests_df), percentile, window_seconds
    )


def estimate_hourly_latency_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per hour and model version, more precisely than histogram buckets allow."""
    valid_df = log_df.filter(f"{_HAS_LATENCY} AND model_version IS NOT NULL")
    requests_df = deduplicate_requests(
        valid_df, LOG_HOUR, "model_version", "latency_seconds"
    )
    return estimate_quantiles(
        requests_df, ["hour_start", "model_version"], "latency_seconds", "n_requests"
    )


def compute_fraud_rate_shift(log_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Compare the hourly alert rate with the fraud rate in the training data."""
    training_rate = double(training_df.selectExpr(f"avg({LABEL})").first()[0])
    hourly_df = aggregate(
        deduplicate_requests(
            log_df.filter(HAS_PREDICTION), LOG_HOUR, "predicted_class"
        ),
        ["hour_start"],
        "count(*) AS n_predictions",
        "sum(predicted_class) AS n_alerts",
    )
    rates_df = with_sql_columns(
        hourly_df, alert_rate="n_alerts / n_predictions", reference_rate=training_rate
    )
    return with_sql_columns(
        rates_df, rate_ratio="try_divide(alert_rate, reference_rate)"
    )


def compute_interval_measures(
    log_df: DataFrame, interval_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute dashboard measures per interval. Each interval's result depends only on its own rows."""
    return aggregate(
        deduplicate_requests(
            log_df,
            f"{floor_timestamp('logged_at', interval_seconds)} AS interval_start",
            *_MEASUREMENTS,
        ),
        ["interval_start"],
        f"count(*) / {interval_seconds} AS request_rate",
        f"count_if(failed) / {interval_seconds} AS error_rate",
        "count_if(decision = 0) AS legits",
        "count_if(decision = 1) AS frauds",
        "avg(probability) AS mean_probability",
        f"{cumulative_counts('latency', LATENCY_BOUNDS)} AS counts",
    )


def dashboard(intervals_df: DataFrame) -> DataFrame:
    """Build the dashboard metrics from ``compute_interval_measures`` output.

    Returns throughput, error rate, cumulative predictions by class, mean probability and p95 latency.
    """
    return _with_running_totals(
        intervals_df, [], "interval_start", legit_total="legits", fraud_total="frauds"
    ).selectExpr(
        "interval_start",
        "request_rate",
        "error_rate",
        "legit_total",
        "fraud_total",
        "mean_probability",
        f"{histogram_quantile('counts', LATENCY_BOUNDS, 0.95)} AS latency_p95",
    )


def compute_partial_rollups(requests_df: DataFrame) -> DataFrame:
    """Compute ``ROLLUP_MEASURES`` per hour and replica. ``requests_df`` must be deduplicated."""
    agg_exprs = (f"{expr} AS {name}" for name, (expr, _) in ROLLUP_MEASURES.items())
    measurements_df = requests_df.selectExpr(LOG_HOUR, "replica_name", *_MEASUREMENTS)
    return aggregate(measurements_df, ["hour_start", "replica_name"], *agg_exprs)


def finalize_rollups(rollups_df: DataFrame) -> DataFrame:
    """Convert the sums in merged rollups to means."""
    return rollups_df.selectExpr(
        "hour_start",
        "replica_name",
        "n_requests",
        "n_errors",
        "n_success",
        "n_alerts",
        "try_divide(probability_sum, n_probabilities) AS mean_probability",
        "try_divide(latency_sum, n_latencies) AS mean_latency",
        "max_latency",
    )
