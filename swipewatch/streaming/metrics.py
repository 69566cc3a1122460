"""Streaming service metrics from the request log. Late rows update their event-time window; duplicates count once."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import monitoring
from swipewatch.operators.grouping import aggregate
from swipewatch.sources.stored import MergedTable
from swipewatch.streaming.ledger import (
    DEDUP_WINDOW_SECONDS,
    DeduplicationStore,
    distinct_rows,
)
from swipewatch.streaming.running import BATCH_INTERVAL, for_each_update


class _LogAggregates(ABC):
    """Aggregates per ``key``, stored under ``path`` and updated incrementally with each micro-batch's new requests.

    ``needs`` lists the required log columns, and ``merges`` the SQL expressions that combine partial aggregates.
    """

    key: tuple[str, ...]
    needs: tuple[str, ...]
    merges: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watermark_seconds: int = DEDUP_WINDOW_SECONDS,
    ):
        self.totals = MergedTable(
            spark,
            f"{path}/totals",
            lambda partials_df: aggregate(partials_df, self.key, *self.merges),
        )
        self.requests = DeduplicationStore(
            spark, f"{path}/requests", "request_id", "logged_at", watermark_seconds
        )
        self._checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def summarize(self, requests_df: DataFrame) -> DataFrame:
        """Compute partial aggregates from deduplicated requests."""

    def follow(
        self,
        log_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Keep the aggregates up to date from a stream of log rows."""
        counted_df = self.requests.with_sightings(
            log_df.select("request_id", "logged_at", *self.needs)
        )
        for_each_update(
            counted_df,
            self.add,
            self._checkpoint,
            until_idle,
            interval,
            reduce_first=distinct_rows,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently, writing only the affected keys."""
        self.totals.merge(
            self.summarize(self.requests.admit(batch_df, batch_id)), batch_id
        )


class RequestRates(_LogAggregates):
    """Throughput and error rates. Counts are stored per scrape interval and windowed on read."""

    needs = ("endpoint", "status")
    key = ("scrape_at", *needs)
    merges = ("sum(n_new) AS n_new",)

    def summarize(self, requests_df: DataFrame) -> DataFrame:
        return monitoring.count_requests_per_scrape(requests_df, self.needs)

    def read(self, window_seconds: int = monitoring.MINUTE) -> DataFrame:
        """Return requests per second by endpoint and status for each sliding window."""
        return monitoring.compute_sliding_rate(
            self.totals.read(), self.needs, window_seconds, "requests"
        )

    def read_errors(self, window_seconds: int = monitoring.FIVE_MINUTES) -> DataFrame:
        """Return errors per second by error type for each sliding window."""
        return monitoring.compute_sliding_error_rate(self.totals.read(), window_seconds)


class Latencies(_LogAggregates):
    """Latency histograms per scrape interval, supporting any percentile over any window."""

    needs = ("status", "latency_seconds")
    key = ("scrape_at",)
    merges = (monitoring.MERGED_LATENCIES,)

    def summarize(self, requests_df: DataFrame) -> DataFrame:
        return monitoring.bucket_latencies_per_scrape(requests_df)

    def read(
        self, percentile: int = 95, window_seconds: int = monitoring.FIVE_MINUTES
    ) -> DataFrame:
        """Return the latency percentile for each sliding window."""
        return monitoring.compute_sliding_latency(
            self.totals.read(), percentile, window_seconds
        )


class HourlyRollups(_LogAggregates):
    """Requests, errors, alerts, probability and latency per hour and replica."""

    needs = (
        "replica_name",
        "status",
        "predicted_class",
        "fraud_probability",
        "latency_seconds",
    )
    key = ("hour_start", "replica_name")
    merges = tuple(
        f"{merge_func}({column}) AS {column}"
        for column, (_, merge_func) in monitoring.ROLLUP_MEASURES.items()
    )

    def summarize(self, requests_df: DataFrame) -> DataFrame:
        return monitoring.compute_partial_rollups(requests_df)

    def read(self) -> DataFrame:
        """Return the metrics for each hour and replica."""
        return monitoring.finalize_rollups(self.totals.read())
