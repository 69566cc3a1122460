"""Fit the candidate classifiers and their preprocessing stages with MLlib."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions.sql import array, double, text
from swipewatch.models.forest import Forest
from swipewatch.models.linear import LinearModel
from swipewatch.operators.features import (
    SCALED_COLUMNS,
    VECTOR_ORDER,
    Scaler,
    TrainingSummary,
    summarize,
)
from swipewatch.operators.sampling import bounded_sample
from swipewatch.schema import FEATURES, LABEL, COLUMN_TO_NAME
from swipewatch.session import concurrently, materialize, new_workspace_path
from swipewatch.settings import BoostingSettings, ForestSettings, TrainingSettings

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": LABEL,
    "weightCol": "_weight",
    "rawPredictionCol": "_raw",
    "probabilityCol": "_probabilities",
    # MLlib's prediction column is unused: it predicts "legitimate" when the probability equals the threshold.
    "predictionCol": "_decision",
}


@dataclass(frozen=True)
class FittedPipeline:
    """A fitted MLlib pipeline with scaler, vector assembler and classifier stages."""

    stages: PipelineModel

    def with_probability(
        self, transactions: DataFrame, name: str = "fraud_probability"
    ) -> DataFrame:
        """Add the fraud probability to a batch or streaming DataFrame. Features must be finite."""
        probability = vector_to_array(_COLUMN_PARAMS["probabilityCol"])[1]
        return self.stages.transform(transactions).select(
            *transactions.columns, probability.alias(name)
        )


def _build_logistic_regression(settings: TrainingSettings, rows: int) -> Estimator:
    params = settings.logistic_regression
    # MLlib averages the loss over the total weight, which equals the number of rows.
    penalty = 1 / (params.inverse_penalty * rows)
    return LogisticRegression(
        regParam=penalty,
        standardization=False,
        maxIter=params.max_iterations,
        tol=1e-10,
    )


def _build_random_forest(settings: TrainingSettings, rows: int) -> Estimator:
    params = settings.random_forest
    # Cache each row's node ids to avoid traversing every tree from the root on each pass.
    return RandomForestClassifier(
        numTrees=params.trees,
        maxDepth=params.depth,
        maxBins=params.bins,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
        cacheNodeIds=True,
    )


def _build_boosted_trees(settings: TrainingSettings, rows: int) -> Estimator:
    params = settings.boosted_trees
    return GBTClassifier(
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        seed=settings.seed,
    )


_CLASSIFIER_BUILDERS = {
    LOGISTIC_REGRESSION: _build_logistic_regression,
    RANDOM_FOREST: _build_random_forest,
    BOOSTED_TREES: _build_boosted_trees,
}


def build_model_pipeline(
    model_type: str, summary: TrainingSummary, settings: TrainingSettings
) -> Pipeline:
    """Build a pipeline with scaler, vector assembler and classifier stages."""
    classifier = _CLASSIFIER_BUILDERS[model_type](settings, summary.rows)
    for parameter, column in _COLUMN_PARAMS.items():
        classifier.set(classifier.getParam(parameter), column)
    scaled_exprs = ", ".join(
        f"{summary.scaler.scaled(column)} AS _{column}" for column in SCALED_COLUMNS
    )
    input_columns = [
        f"_{column}" if column in SCALED_COLUMNS else column for column in VECTOR_ORDER
    ]
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {scaled_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=input_columns, outputCol=_COLUMN_PARAMS["featuresCol"]
            ),
            classifier,
        ]
    )


def fit(
    model_type: str,
    training: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    summary: TrainingSummary | None = None,
) -> LinearModel | Forest | FittedPipeline:
    """Fit a classifier on cleaned data. Candidates trained on the same data can reuse one ``summary``."""
    summary = summary or summarize(training)
    if not (summary.legit_rows and summary.fraud_rows):
        raise ValueError("Training needs rows of both classes.")
    if model_type not in _CLASSIFIER_BUILDERS:
        raise ValueError(
            f"Unknown model type {model_type!r}; choose among {sorted(_CLASSIFIER_BUILDERS)}."
        )
    if model_type == LOGISTIC_REGRESSION:
        classifier = _fit_pipeline(model_type, training, summary, settings).stages[-1]
        weights = dict(zip(VECTOR_ORDER, classifier.coefficients.toArray().tolist()))
        return LinearModel.from_scaler(summary.scaler, weights, classifier.intercept)
    rows, summary = prepare_tree_training_data(
        training, summary, getattr(settings, model_type), settings.seed
    )
    if model_type == RANDOM_FOREST:
        return _fit_forest(rows, summary, settings)
    return FittedPipeline(_fit_pipeline(model_type, rows, summary, settings))


def prepare_tree_training_data(
    training: DataFrame,
    summary: TrainingSummary,
    params: ForestSettings | BoostingSettings,
    seed: int,
) -> tuple[DataFrame, TrainingSummary]:
    """Return the training sample for tree models and its summary, which determines the class weights.

    MLlib samples per partition, so rows are partitioned and sorted by value to keep training deterministic. The scaler
    is rounded because its last digits depend on floating-point summation order.
    """
    sample = bounded_sample(
        training, {0: summary.legit_rows, 1: summary.fraud_rows}, params.max_rows, seed
    )
    columns = [*FEATURES, LABEL]
    rows = materialize(
        sample.select(*columns)
        .repartition(params.partitions, *columns)
        .sortWithinPartitions(*columns)
    )
    summary = summarize(rows)
    scaler_stats = (summary.scaler.centers, summary.scaler.scales)
    scaler = Scaler(
        *(
            {column: float(f"{value:.6g}") for column, value in stats.items()}
            for stats in scaler_stats
        )
    )
    return rows, replace(summary, scaler=scaler)


def _fit_pipeline(
    model_type: str,
    rows: DataFrame,
    summary: TrainingSummary,
    settings: TrainingSettings,
) -> PipelineModel:
    weight_expr = (
        summary.class_weight if getattr(settings, model_type).balanced else "1D"
    )
    if model_type == RANDOM_FOREST:
        # Sums of single-precision weights are exact in any order, so ties between splits are broken deterministically.
        weight_expr = f"double(float({weight_expr}))"
    weighted = rows.selectExpr(
        *FEATURES, LABEL, f"{weight_expr} AS {_COLUMN_PARAMS['weightCol']}"
    )
    return build_model_pipeline(model_type, summary, settings).fit(weighted)


def _fit_forest(
    rows: DataFrame, summary: TrainingSummary, settings: TrainingSettings
) -> Forest:
    spark = rows.sparkSession
    params = settings.random_forest

    def fit_tree_batch(start: int, stop: int) -> DataFrame:
        # MLlib adds the partition index to the seed, so space batch seeds by the partition count to avoid overlap.
        seed = settings.seed + start * params.partitions
        batch_settings = replace(
            settings, seed=seed, random_forest=replace(params, trees=stop - start)
        )
        return _to_node_table(
            spark,
            _fit_pipeline(RANDOM_FOREST, rows, summary, batch_settings).stages[-1],
            summary.scaler,
            start,
        )

    bounds = (
        np.linspace(0, params.trees, min(params.lots, params.trees) + 1)
        .round()
        .astype(int)
        .tolist()
    )
    return Forest(
        reduce(
            DataFrame.union,
            concurrently(
                spark, *(partial(fit_tree_batch, *batch) for batch in pairwise(bounds))
            ),
        )
    )


def _to_node_table(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    scaler: Scaler,
    tree_offset: int,
) -> DataFrame:
    """Convert an MLlib forest to a node table with splits on unscaled features, for publishing and explanations.

    MLlib exposes the leaf class weights only in the saved model's Parquet files.
    """
    path = new_workspace_path(spark, "forest")
    forest.save(path)
    name, center, scale = (
        f"get({array(values)}, split.featureIndex)"
        for values in (
            (text(COLUMN_TO_NAME[column]) for column in VECTOR_ORDER),
            (double(scaler.centers.get(column, 0)) for column in VECTOR_ORDER),
            (double(scaler.scales.get(column, 1)) for column in VECTOR_ORDER),
        )
    )
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return nodes.selectExpr(
        f"treeID + {tree_offset}L AS tree_no",
        "bigint(id) AS node_no",
        f"{name} AS feature",
        f"get(split.leftCategoriesOrThreshold, 0) * {scale} + {center} AS split_value",
        "bigint(nullif(leftChild, -1)) AS left_no",
        "bigint(nullif(rightChild, -1)) AS right_no",
        "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D) AS fraud_share",
    )
