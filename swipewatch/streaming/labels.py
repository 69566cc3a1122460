"""Streaming jobs that track the latest label for each request and join labels to their predictions."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.clock import HOUR, floor_timestamp, add_seconds
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.operators.labels import (
    HAS_VALID_LABEL,
    MAX_DELAY_SECONDS,
    current_labels,
    match_verdicts,
)
from swipewatch.operators.monitoring import HAS_PREDICTION
from swipewatch.schema import LABEL
from swipewatch.session import concurrently
from swipewatch.sources.stored import MergedTable, StoredTable
from swipewatch.streaming.ledger import (
    ALL_NEW,
    DEDUP_WINDOW_SECONDS,
    OCCURRENCE_COUNT,
    DeduplicationStore,
    try_get_distinct_rows,
)
from swipewatch.streaming.running import BATCH_INTERVAL, for_each_update

_LABEL_COLUMNS = ("label_id", "request_id", "labelled_at", LABEL)
_PREDICTION_COLUMNS = ("request_id", "logged_at", "predicted_class", "model_version")


class CurrentLabels:
    """Maintains a table under ``path`` with the latest label for each request, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, path: str, dedup_window: int = DEDUP_WINDOW_SECONDS
    ):
        self.labels = MergedTable(spark, f"{path}/labels", current_labels)
        self.verdicts = DeduplicationStore(
            spark, f"{path}/verdicts", "label_id", "labelled_at", dedup_window
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        labels_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Update the table from a stream of labels."""
        counted_df = self.verdicts.with_sightings(
            labels_df.filter(HAS_VALID_LABEL).select(*_LABEL_COLUMNS)
        )
        for_each_update(counted_df, self.add, self._checkpoint, until_idle, interval)

    def add(self, labels_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and upsert one micro-batch of valid labels. Idempotent on replay."""
        new_labels_df = self.verdicts.admit(labels_df, batch_id).selectExpr(
            "*", "1L AS n_verdicts"
        )
        self.labels.merge(current_labels(new_labels_df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest label and the label count for each request."""
        return self.labels.read()


def _drop_lookup_data(first_batch: DataFrame) -> DataFrame:
    """Drop the first batch's summary rows and columns that are only used to look up earlier rows."""
    return first_batch.filter("logged_at IS NOT NULL OR label_id IS NOT NULL").drop(
        "period", "outer_verdicts"
    )


class VerdictMatches:
    """A stream-stream join of the API log and labels, where either side may arrive first and any row may be late.

    Event time is split into tumbling windows as long as the maximum delay, so a label's prediction is in the same
    window or the previous one. For each request and recent window, Spark's keyed state holds a fixed-size summary: the
    prediction, the label count, and the first and last label. Partial aggregation prevents task skew from requests
    with very many labels. Both sides are also persisted in deduplication stores under ``path``, which are read only as
    a fallback when no summary resolves a lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: int = MAX_DELAY_SECONDS,
        dedup_window: int = DEDUP_WINDOW_SECONDS,
    ):
        self.matches = StoredTable(spark, f"{path}/matches")
        self.decisions = DeduplicationStore(
            spark, f"{path}/decisions", "request_id", "logged_at", dedup_window
        )
        self.verdicts = DeduplicationStore(
            spark, f"{path}/verdicts", "label_id", "labelled_at", dedup_window
        )
        self._max_delay = max_delay
        self._period = max(max_delay, 1)
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        log_df: DataFrame,
        labels_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Join the two streams, appending matches as they are found."""
        predictions_df = log_df.filter(HAS_PREDICTION).select(*_PREDICTION_COLUMNS)
        labels_df = labels_df.filter(HAS_VALID_LABEL).select(*_LABEL_COLUMNS)
        events_df = predictions_df.unionByName(
            self.verdicts.with_sightings(labels_df), allowMissingColumns=True
        )
        combined_df = events_df.unionByName(
            self._summaries(predictions_df, labels_df), allowMissingColumns=True
        )
        for_each_update(
            combined_df,
            self._add,
            self._checkpoint,
            until_idle,
            interval,
            reduce_first=_drop_lookup_data,
        )

    def read(self) -> DataFrame:
        """Return one row per label that followed its prediction within the maximum delay."""
        return self.matches.read()

    def _summaries(self, predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        both_windows_expr = f"explode(array(labelled_at, {add_seconds('labelled_at', -self._period)})) AS moment"
        exploded_labels_df = labels_df.selectExpr(
            "request_id",
            f"struct({', '.join(_LABEL_COLUMNS)}) AS verdict",
            both_windows_expr,
        )
        events_df = with_sql_columns(predictions_df, moment="logged_at").unionByName(
            exploded_labels_df, allowMissingColumns=True
        )
        summaries_df = aggregate(
            events_df.withWatermark(
                "moment", f"{self._period + self.decisions.memory} seconds"
            ),
            ["request_id", f"window(moment, '{self._period} seconds') AS window"],
            *(f"max({column}) AS {column}" for column in _PREDICTION_COLUMNS[1:]),
            f"count(logged_at) AS {OCCURRENCE_COUNT}",
            "count(verdict) AS n_verdicts",
            "array(min(verdict), max(verdict)) AS outer_verdicts",
        )
        return with_sql_columns(summaries_df, period="window.start").drop("window")

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join one micro-batch of predictions, labels and their summaries. Idempotent on replay."""
        match_labels = partial(match_verdicts, max_delay=self._max_delay)
        if not self.matches.exists(batch_id):
            self.matches.append(
                match_labels(*self._admit_first(batch_df, batch_id)), batch_id
            )
            return
        predictions_df, labels_df = self._admit(batch_df, OCCURRENCE_COUNT, batch_id)
        summaries_df = batch_df.filter("period IS NOT NULL")
        all_predictions_df, earlier_labels_df = concurrently(
            batch_df.sparkSession,
            partial(
                self._decisions_for, labels_df, summaries_df, predictions_df, batch_id
            ),
            partial(
                self._verdicts_for, predictions_df, summaries_df, labels_df, batch_id
            ),
        )
        self.matches.append(
            match_labels(all_predictions_df, labels_df).unionByName(
                match_labels(predictions_df, earlier_labels_df)
            ),
            batch_id,
        )

    def _admit(
        self, batch_df: DataFrame, marker_column: str, batch_id: int
    ) -> list[DataFrame]:
        """Persist and return the new predictions and labels, which the stores identify using ``marker_column``."""
        return concurrently(
            batch_df.sparkSession,
            partial(
                self.decisions.admit,
                batch_df.filter("logged_at IS NOT NULL").select(
                    *_PREDICTION_COLUMNS, marker_column
                ),
                batch_id,
            ),
            partial(
                self.verdicts.admit,
                batch_df.filter("label_id IS NOT NULL").select(
                    *_LABEL_COLUMNS, marker_column
                ),
                batch_id,
            ),
        )

    def _admit_first(self, batch_df: DataFrame, batch_id: int) -> list[DataFrame]:
        """Run ``_admit`` on the first batch. If the state covers all of it, unlabelled predictions are not returned."""
        if (
            distinct_df := try_get_distinct_rows(
                batch_df, [*_PREDICTION_COLUMNS, *_LABEL_COLUMNS]
            )
        ) is None:
            return self._admit(batch_df, OCCURRENCE_COUNT, batch_id)
        _, labels_df = self._admit(distinct_df, ALL_NEW, batch_id)
        return [
            distinct_df.filter("logged_at IS NOT NULL AND n_verdicts > 0").select(
                *_PREDICTION_COLUMNS
            ),
            labels_df,
        ]

    def _decisions_for(
        self,
        labels_df: DataFrame,
        summaries_df: DataFrame,
        new_predictions_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return the new predictions plus earlier candidates: a superset of those that match ``labels_df``."""
        candidates_df = (
            summaries_df.filter("logged_at IS NOT NULL")
            .select(*_PREDICTION_COLUMNS)
            .unionByName(new_predictions_df)
        )
        unresolved_df = self._without(
            labels_df, add_seconds("labelled_at", -self._period), summaries_df
        )
        stored_df = self.decisions.near(
            unresolved_df,
            "labelled_at",
            batch_id,
            hours_before=math.ceil(self._period / HOUR),
        )
        if stored_df is not None:
            candidates_df = candidates_df.unionByName(
                stored_df.join(unresolved_df, "request_id", "left_semi")
            )
        return candidates_df.dropDuplicates(["request_id"])

    def _verdicts_for(
        self,
        predictions_df: DataFrame,
        summaries_df: DataFrame,
        new_labels_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return candidate labels from earlier batches: a superset of those that match ``predictions_df``."""
        complete_summaries_df = summaries_df.filter(
            "n_verdicts <= 2 OR outer_verdicts[0] = outer_verdicts[1]"
        )
        candidates_df = complete_summaries_df.filter(
            "n_verdicts > 0 AND logged_at IS NOT NULL"
        ).selectExpr("inline(outer_verdicts)")
        unresolved_df = self._without(
            predictions_df, "logged_at", complete_summaries_df
        )
        stored_df = self.verdicts.near(
            unresolved_df,
            "logged_at",
            batch_id,
            hours_after=math.ceil(self._period / HOUR),
        )
        if stored_df is not None:
            candidates_df = candidates_df.unionByName(
                stored_df.join(unresolved_df, "request_id", "left_semi")
            )
        return candidates_df.dropDuplicates(["label_id"]).join(
            new_labels_df, "label_id", "left_anti"
        )

    def _without(
        self, df: DataFrame, timestamp_expr: str, summaries_df: DataFrame
    ) -> DataFrame:
        """Return the rows whose request has no summary for the window containing ``timestamp_expr``."""
        return with_sql_columns(
            df, period=floor_timestamp(timestamp_expr, self._period)
        ).join(summaries_df, ["request_id", "period"], "anti")
