"""Drift monitors on the request stream."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs.baselines import load_baseline
from swipewatch.operators.drift import Baseline, RollingMonitor, compute_hourly_drift
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.requests import get_accepted_requests
from swipewatch.session import cached, concurrently, repartition_if_small
from swipewatch.sources.stored import KeyedTable, StoredTable
from swipewatch.streaming.running import BATCH_INTERVAL, for_each_batch, for_each_update

_log = logging.getLogger(__name__)


class RollingDrift:
    """Runs a rolling drift monitor on a stream, storing its calculations and state under ``path``.

    Keyed state would route all of a busy replica's requests through one task. Instead, each micro-batch is numbered and
    aggregated across the cluster, and the state is a table of pane sums. Requests are processed in ``request_no``
    order within a batch and in arrival order across batches. Requests that arrive after a higher ``request_no`` make
    results depend on batch boundaries, so they are counted in ``arrivals`` and trigger a warning.

    If ``baseline_path`` is set, the baseline is reloaded for each batch, so retraining takes effect without a restart.
    Until a baseline is saved, counts and windows still advance and only the comparison is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        monitor: RollingMonitor,
        baseline_path: str | None = None,
    ):
        self.monitor = replace(monitor, all_features=True) if baseline_path else monitor
        self.arrivals = StoredTable(spark, f"{path}/arrivals")
        self.calculations = StoredTable(spark, f"{path}/calculations")
        self._panes = StoredTable(spark, f"{path}/panes")
        self._baseline_path = baseline_path
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        requests_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Monitor a stream of requests for drift."""
        for_each_batch(requests_df, self.add, self._checkpoint, until_idle, interval)

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Idempotent on replay."""
        with cached(
            self.monitor.observations(
                get_accepted_requests(repartition_if_small(requests_df))
            )
        ) as accepted_df:
            self.observe(accepted_df, batch_id)

    def observe(self, accepted_df: DataFrame, batch_id: int) -> DataFrame:
        """Update the previous batch's state with already parsed requests and return the new calculations."""
        spark = accepted_df.sparkSession
        observations_df = self.monitor.observations(accepted_df)
        if self._baseline_path:
            self.monitor = replace(
                self.monitor,
                baseline=_load_baseline_or_empty(spark, self._baseline_path),
            )
        previous_panes_df = (
            self._panes.read(batch_id) if self._panes.exists(batch_id) else None
        )
        panes_df, _ = concurrently(
            spark,
            partial(
                self._panes.replace,
                self.monitor.panes(observations_df, previous_panes_df),
                batch_id,
            ),
            partial(self._check_order, observations_df, batch_id),
        )
        return self.calculations.append(self.monitor.calculations(panes_df), batch_id)

    def _check_order(self, observations_df: DataFrame, batch_id: int) -> None:
        """Track each monitor's ``highest_request_no`` and count out-of-order requests in ``n_out_of_order``."""
        keys = list(self.monitor.keys)
        if not self.arrivals.exists(batch_id):
            initial_df = aggregate(
                observations_df,
                keys,
                "max(request_no) AS highest_request_no",
                "0L AS n_out_of_order",
            )
            self.arrivals.replace(initial_df, batch_id)
            return
        previous_df = self.arrivals.read(batch_id)
        max_request_df = previous_df.selectExpr(*keys, "highest_request_no AS highest")
        if keys:
            with_max_df = observations_df.join(max_request_df, keys, "left")
        else:
            with_max_df = observations_df.withColumn("highest", max_request_df.scalar())
        combined_df = previous_df.union(
            with_max_df.selectExpr(
                *keys, "request_no", "bigint((request_no < highest) IS TRUE)"
            )
        )
        agg_exprs = (
            "max(highest_request_no) AS highest_request_no",
            "sum(n_out_of_order) AS n_out_of_order",
        )
        updated_df = self.arrivals.replace(
            aggregate(combined_df, keys, *agg_exprs), batch_id
        )
        delta_df = updated_df.select("n_out_of_order").union(
            previous_df.selectExpr("-n_out_of_order")
        )
        if n_out_of_order := delta_df.selectExpr("sum(n_out_of_order)").first()[0]:
            _log.warning(
                "Batch %d has %d requests that are out of order; they count as they came.",
                batch_id,
                n_out_of_order,
            )

    def read(self) -> DataFrame:
        """Return all drift calculations so far."""
        return self.calculations.read()

    def snapshot(self) -> DataFrame:
        """Return the window fill level and latest calculation for each monitor that has observations."""
        totals_df = aggregate(
            self._panes.read(), self.monitor.keys, "max(observation_no) AS observed"
        )
        return self.monitor.describe(totals_df, self.monitor.latest(self.read()))


def _load_baseline_or_empty(spark: SparkSession, path: str) -> Baseline:
    try:
        return Baseline.of(load_baseline(spark, path))
    except FileNotFoundError:
        return Baseline({})


class HourlyDrift:
    """Maintains a drift report per hour and feature under ``path``.

    The streaming state is just one row of statistical moments per hour, so it needs no watermark and drops no late data.
    """

    def __init__(self, spark: SparkSession, path: str, baseline: Baseline):
        self.baseline = baseline
        self.report = KeyedTable(spark, f"{path}/report", ["hour_start", "feature"])
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        requests_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Update the report from a stream of requests."""
        updates_df = compute_hourly_drift(
            get_accepted_requests(requests_df), self.baseline
        )
        for_each_update(
            updates_df, self.report.upsert, self._checkpoint, until_idle, interval
        )

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.report.read()
