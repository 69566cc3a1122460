"""Detection of feature drift between live inputs and the training data.

A feature's *shift* is the distance of its current mean from the baseline mean, in baseline standard deviations. A
rolling monitor computes it over count-based sliding windows. Since the windows overlap, observations are pre-aggregated
into *panes*, the slices between window boundaries, and each window sums a few panes. Panes are also the only state a
stream needs to keep.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.clock import HOUR, floor_timestamp
from swipewatch.functions.sql import array, double
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.ordered import (
    BLOCK_COLUMN,
    assign_blocks_by_quantile,
    with_preceding_aggregates,
    with_row_number,
)
from swipewatch.schema import NAME_TO_COLUMN, FEATURE_NAMES, FEATURES, MONITORED_NAMES
from swipewatch.session import materialize
from swipewatch.settings import DriftWindow

# Shifts of at least this many standard deviations are flagged. Standard deviations are floored at _MIN_STDDEV.
DRIFT_THRESHOLD = 3.0
_MIN_STDDEV = 1e-9

_CLAMPED_STDDEV = f"if(ref_std < {double(_MIN_STDDEV)}, {double(_MIN_STDDEV)}, ref_std)"
_CALCULATIONS_PER_BLOCK = 1 << 16


def compute_baseline_statistics(
    training: DataFrame, features: Sequence[str] = MONITORED_NAMES
) -> DataFrame:
    """Compute each feature's ``ref_mean`` and sample standard deviation ``ref_std`` from unscaled training rows."""
    statistics = array(
        f"struct('{name}' AS feature, avg({NAME_TO_COLUMN[name]}) AS ref_mean, stddev_samp({NAME_TO_COLUMN[name]}) AS ref_std)"
        for name in features
    )
    return training.selectExpr(f"{statistics} AS statistics").selectExpr(
        "inline(statistics)"
    )


@dataclass(frozen=True)
class Baseline:
    """The mean and standard deviation of each monitored feature, keyed by feature name."""

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def of(cls, table: DataFrame) -> Baseline:
        """Load a table with one row per feature. Unknown features are dropped, so at most 30 rows are collected."""
        known_features = table.filter(F.col("feature").isin(*FEATURE_NAMES)).select(
            "feature", "ref_mean", "ref_std"
        )
        return cls(
            {name: (mean, stddev) for name, mean, stddev in known_features.collect()}
        )

    @property
    def columns(self) -> list[str]:
        """The column names of the monitored features."""
        return [
            NAME_TO_COLUMN[name] for name in FEATURE_NAMES if name in self.statistics
        ]

    def compare(
        self,
        summaries: DataFrame,
        id_columns: Sequence[str],
        metrics_sql: Callable[[str], str],
        keep_all: bool = False,
    ) -> DataFrame:
        """Unpivot each row into one row per feature, with its ``mean_shift`` and ``drift_flag``.

        ``metrics_sql`` maps a feature column to aliased SQL expressions, which must include ``current_mean``. An empty
        baseline produces no rows, or rows with null metrics if ``keep_all`` is set.
        """
        entries = [
            f"struct('{name}' AS feature, {metrics_sql(NAME_TO_COLUMN[name])}, "
            f"{double(mean)} AS ref_mean, {double(stddev)} AS ref_std)"
            for name, (mean, stddev) in self.statistics.items()
        ]
        if not entries:
            summaries = with_sql_columns(
                summaries.filter(F.lit(keep_all)),
                absent=double(None),
                absent_std=double(None),
            )
            entries = [
                f"struct(string(NULL) AS feature, {metrics_sql('absent')}, absent AS ref_mean, absent AS ref_std)"
            ]
        unpivoted = summaries.selectExpr(*id_columns, f"inline({array(entries)})")
        shifts = with_sql_columns(
            unpivoted, mean_shift=f"abs(current_mean - ref_mean) / {_CLAMPED_STDDEV}"
        )
        return with_sql_columns(
            shifts,
            drift_flag=f"(nanvl(mean_shift, NULL) >= {double(DRIFT_THRESHOLD)}) IS TRUE",
        )


def mean_shift(observations: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute each feature's shift over all observations. Empty input produces no rows."""
    averages = (f"avg({column}) AS {column}" for column in baseline.columns)
    means = observations.selectExpr("count(*) AS n_rows", *averages)
    compared = baseline.compare(
        means.filter("n_rows > 0"),
        ["n_rows"],
        lambda column: f"{column} AS current_mean",
    )
    return compared.select(
        "feature", "n_rows", "current_mean", "ref_mean", "mean_shift", "drift_flag"
    )


def compute_hourly_drift(observations: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the shift and standard deviation ratio per feature and hour of ``received_at``. Supports streaming."""
    moments = aggregate(
        observations,
        [f"{floor_timestamp('received_at', HOUR)} AS hour_start"],
        "count(*) AS n_rows",
        *(f"avg({column}) AS {column}" for column in baseline.columns),
        *(f"stddev_samp({column}) AS {column}_std" for column in baseline.columns),
    )
    compared = baseline.compare(
        moments,
        ["hour_start", "n_rows"],
        lambda column: f"{column} AS current_mean, {column}_std AS current_std",
    )
    return compared.selectExpr(
        "hour_start",
        "feature",
        "n_rows",
        "current_mean",
        "current_std",
        "mean_shift",
        f"current_std / {_CLAMPED_STDDEV} AS std_ratio",
        "drift_flag",
    )


@dataclass(frozen=True)
class RollingMonitor:
    """Monitors drift in ``request_no`` order, per ``keys`` group or globally if there are no keys.

    Only baseline features are aggregated, unless ``all_features`` is set to allow comparison with any future baseline.
    """

    baseline: Baseline
    keys: tuple[str, ...] = ()
    window: DriftWindow = DriftWindow()
    all_features: bool = False

    @property
    def columns(self) -> list[str]:
        """The feature columns to aggregate."""
        return list(FEATURES) if self.all_features else self.baseline.columns

    def observations(self, accepted: DataFrame) -> DataFrame:
        """Select the columns that the monitor needs from accepted requests."""
        return accepted.select(*self.keys, "request_no", "received_at", *self.columns)

    def panes(
        self, observations: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        """Number the observations and aggregate them by pane. The input is scanned three times.

        If ``previous`` panes are given, numbering continues from them, and those that can still fall in a window are
        carried over. A pane is ``fresh`` if it contains any new observation.
        """
        keys = list(self.keys)
        pane_size = self.window.pane
        offsets = (
            None
            if previous is None
            else aggregate(previous, keys, "max(observation_no) AS observation_no")
        )
        blocks = assign_blocks_by_quantile(observations, "request_no")
        partials = with_row_number(
            blocks, keys, ["request_no"], "observation_no", offsets
        ).drop(BLOCK_COLUMN)
        partials = with_sql_columns(partials, n_rows="1L", fresh="true")
        if previous is not None:
            partials = partials.unionByName(
                with_sql_columns(self._within_reach(previous), fresh="false")
            )
        return self._merge(
            partials, f"(observation_no - 1) div {pane_size} AS pane_no"
        ).drop("pane_no")

    def calculations(self, panes: DataFrame) -> DataFrame:
        """Return one row per feature for each drift calculation triggered by new observations."""
        return self._compared(self._windows(panes))

    def latest(self, calculations: DataFrame) -> DataFrame:
        """Return the latest calculation for each monitor and feature."""
        return _get_latest_observations(calculations, [*self.keys, "feature"])

    def snapshot(self, validated: DataFrame) -> DataFrame:
        """Return each monitor's state after the ``validated`` requests. Only ``accepted`` requests are observed."""
        requests = materialize(
            validated.select("accepted", *self.observations(validated).columns)
        )
        latest = _get_latest_observations(
            self._windows(self.panes(self.observations(requests.filter("accepted")))),
            self.keys,
        )
        totals = aggregate(requests, self.keys, "count_if(accepted) AS observed")
        return self.describe(totals, self._compared(latest, keep_all=True))

    def describe(self, totals: DataFrame, last_calculations: DataFrame) -> DataFrame:
        """Summarize each monitor in one row, from its ``observed`` request count and its latest calculation."""
        return aggregate(
            totals.unionByName(last_calculations, allowMissingColumns=True),
            self.keys,
            "max(observed) AS total_observations",
            f"{self.window.size} AS window_capacity",
            f"int(least(max(observed), {self.window.size})) AS window_size",
            "max(received_at) AS last_calculated_at",
            "max(mean_shift) AS max_shift",
            "int(count_if(drift_flag)) AS n_flagged",
        )

    def episodes(self, calculations: DataFrame) -> DataFrame:
        """Collapse each run of consecutive flagged calculations for a feature into one row."""
        series_keys = [*self.keys, "feature"]
        block_sql = f"observation_no div {self.window.interval * _CALCULATIONS_PER_BLOCK} AS {BLOCK_COLUMN}"
        blocks = materialize(
            calculations.selectExpr(
                *series_keys, "observation_no", "mean_shift", "drift_flag", block_sql
            )
        )
        # Gaps and islands: an episode and the unflagged row that ends it share a count of preceding unflagged rows.
        counted = with_preceding_aggregates(
            blocks,
            series_keys,
            ["observation_no"],
            sums={"calm_before": "bigint(NOT drift_flag)"},
        )
        episodes = aggregate(
            counted,
            [*series_keys, "calm_before"],
            "min(observation_no) AS first_observation_no",
            "max(observation_no) FILTER (WHERE drift_flag) AS last_observation_no",
            "count_if(drift_flag) AS n_calculations",
            "max(mean_shift) FILTER (WHERE drift_flag) AS peak_shift",
            "every(drift_flag) AS still_open",
        )
        return episodes.filter("n_calculations > 0").drop("calm_before")

    def _merge(self, partials: DataFrame, group_by: str) -> DataFrame:
        """Sum observations or panes by group, keeping the last observation's number, request number and timestamp."""
        return aggregate(
            partials,
            [*self.keys, group_by],
            "max(observation_no) AS observation_no",
            "max_by(request_no, observation_no) AS request_no",
            "max_by(received_at, observation_no) AS received_at",
            "sum(n_rows) AS n_rows",
            "max(fresh) AS fresh",
            *(f"sum({column}) AS {column}" for column in self.columns),
        )

    def _windows(self, panes: DataFrame) -> DataFrame:
        size = self.window.size
        interval = self.window.interval
        pane_size = self.window.pane
        pane_offset = f"(observation_no - 1) div {pane_size} * {pane_size}"
        first_window_end = f"({pane_offset}) div {interval} * {interval} + {interval}"
        window_ends = f"explode(sequence({first_window_end}, {first_window_end} + {size - 1}, {interval}L))"
        exploded = with_sql_columns(panes, window_end=window_ends).filter(
            f"window_end <= {pane_offset} + {size}"
        )
        return self._merge(exploded, "window_end").filter(
            "observation_no = window_end AND fresh"
        )

    def _compared(self, windows: DataFrame, keep_all: bool = False) -> DataFrame:
        id_columns = [
            *self.keys,
            "observation_no",
            "request_no",
            "received_at",
            "int(n_rows) AS window_size",
        ]
        return self.baseline.compare(
            windows,
            id_columns,
            lambda column: f"{column} / n_rows AS current_mean",
            keep_all,
        )

    def _within_reach(self, panes: DataFrame) -> DataFrame:
        counts = aggregate(panes, self.keys, "max(observation_no) AS observed")
        counted = (
            panes.join(counts, list(self.keys))
            if self.keys
            else panes.withColumn("observed", counts.scalar())
        )
        return counted.filter(f"observation_no > observed - {self.window.size}").drop(
            "observed"
        )


def _get_latest_observations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``observation_no`` in each group."""
    latest_values = (
        f"max_by({column}, observation_no) AS {column}"
        for column in df.columns
        if column not in keys
    )
    return aggregate(df, keys, *latest_values).filter("observation_no IS NOT NULL")


def compute_distribution_shift(
    live: DataFrame, training: DataFrame, column: str, period: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between live and training ``column`` per non-null ``period``.

    The live empirical CDF is constant between live values, so the largest difference occurs at or just below one. Each
    period therefore needs the training CDF only at its own values, which avoids replicating the training data.
    """
    values = live.select(period, column).unionByName(
        training.select(column), allowMissingColumns=True
    )
    counts = materialize(aggregate(values, [period, column], "count(*) AS n_rows"))
    is_training = f"{period} IS NULL"
    n_training = (
        counts.filter(is_training).selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    )
    # A training row sorts just before live rows with the same value, so they can read its count from ``nearest``.
    cumulative = with_preceding_aggregates(
        assign_blocks_by_quantile(counts, column),
        [],
        [column, period],
        sums={"training_up_to": f"if({is_training}, n_rows, 0L)"},
        maxima={
            "nearest": f"if({is_training}, struct({column} AS value, n_rows), NULL)"
        },
    )
    training_below = (
        f"training_up_to - if(nearest.value = {column}, nearest.n_rows, 0L)"
    )
    cumulative = materialize(
        with_sql_columns(
            cumulative.filter(f"NOT {is_training}"), training_below=training_below
        ).drop("nearest")
    )
    ranked = with_preceding_aggregates(
        cumulative, [period], [column], sums={"live_below": "n_rows"}
    )
    cdf_diffs = (
        f"abs(({live_count}) / n_live - try_divide({training_count}, {n_training}L))"
        for live_count, training_count in (
            ("live_below", "training_below"),
            ("live_below + n_rows", "training_up_to"),
        )
    )
    with_totals = ranked.join(
        aggregate(cumulative, [period], "sum(n_rows) AS n_live"), period
    )
    distances = aggregate(
        with_totals,
        [period, "n_live"],
        f"max(greatest({', '.join(cdf_diffs)})) AS ks_distance",
    )
    return distances.selectExpr(
        period, "n_live", f"{n_training}L AS n_reference", "ks_distance"
    )
