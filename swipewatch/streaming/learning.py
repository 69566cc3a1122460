"""Online training of a classifier on a stream of labelled transactions."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.metrics import confusion_counts
from swipewatch.functions.sql import double
from swipewatch.models.bundle import Bundle, save_bundle
from swipewatch.models.estimators import LOGISTIC_REGRESSION
from swipewatch.models.online import NotConverged, OnlineModel, learn
from swipewatch.operators.thresholds import with_rates
from swipewatch.operators.validation import filter_clean_rows
from swipewatch.schema import LABEL
from swipewatch.session import cached
from swipewatch.settings import DEFAULT_THRESHOLD, TrainingSettings
from swipewatch.sources.stored import CommitLog, StoredTable
from swipewatch.streaming.running import BATCH_INTERVAL, for_each_batch

_STATE_FILE = "state.json"

_log = logging.getLogger(__name__)


class OnlineLearner:
    """Updates a logistic regression with each micro-batch and stores every model state under ``path``.

    Each batch is scored before it is used for training (prequential evaluation), so ``read`` reports performance on
    unseen rows. After each update, ``model_path`` holds a bundle that the scoring jobs can load.

    If training fails to converge, the model is left unchanged, the error is recorded in the ``fault`` column, and the
    batch's rows are quarantined in ``unlearned``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retention: float = 1.0,
        threshold: float = DEFAULT_THRESHOLD,
    ):
        self.model_path = f"{path}/model"
        self.unlearned = StoredTable(spark, f"{path}/unlearned")
        self._spark = spark
        self._retention = retention
        self._threshold = threshold
        self._states = CommitLog(spark, f"{path}/states")
        self._progress = StoredTable(spark, f"{path}/progress")
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        transactions_df: DataFrame,
        *,
        until_idle: bool = False,
        interval: str = BATCH_INTERVAL,
    ) -> None:
        """Train on the clean rows of a stream of transactions."""
        for_each_batch(
            filter_clean_rows(transactions_df),
            self.add,
            self._checkpoint,
            until_idle,
            interval,
        )

    def add(self, clean_df: DataFrame, batch_id: int) -> None:
        """Evaluate on one micro-batch, then train on it. Replaying the batch produces the same model."""
        previous_model = self.state(before=batch_id)
        with cached(clean_df):
            try:
                model, error_message = (
                    learn(previous_model, clean_df, self._retention),
                    None,
                )
            except NotConverged as error:
                model, error_message = None, str(error)
                self.unlearned.append(clean_df, batch_id)
                _log.warning("Batch %d is set aside: %s", batch_id, error_message)
            metrics_df = self._test(previous_model, clean_df, batch_id)
            self._progress.append(
                metrics_df.withColumn("fault", F.lit(error_message).cast("string")),
                batch_id,
            )
        if model is None:
            return
        self._states.add_document(_STATE_FILE, model.to_json(), batch_id)
        name = TrainingSettings.model_name
        version = f"online-{batch_id}"
        bundle = Bundle(
            model.linear,
            self._threshold,
            name,
            LOGISTIC_REGRESSION,
            version,
            datetime.now(UTC),
        )
        save_bundle(self._spark, bundle, self.model_path)

    def state(self, before: int | None = None) -> OnlineModel | None:
        """Load the latest model, or the latest before batch ``before``. Returns None if none had been trained."""
        state_json = self._states.document(_STATE_FILE, before)
        return OnlineModel.from_json(state_json) if state_json else None

    def read(self) -> DataFrame:
        """Return each batch's size and the model's metrics before training on it. The first batch has no metrics."""
        return self._progress.read()

    def _test(
        self, model: OnlineModel | None, clean_df: DataFrame, batch_id: int
    ) -> DataFrame:
        scored_df = clean_df.selectExpr(
            LABEL, f"{model.linear.probability if model else double(None)} AS score"
        )
        counts_df = scored_df.selectExpr(
            f"{batch_id}L AS batch_no",
            f"{model.seen.rows if model else 0}L AS rows_learned_before",
            "count(*) AS n_rows",
            f"count_if({LABEL} = 1) AS n_fraud",
            f"avg(pow(score - {LABEL}, 2)) AS brier_score",
            *confusion_counts(f"score >= {double(self._threshold)}", LABEL),
        )
        return with_rates(counts_df)
