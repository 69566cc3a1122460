"""Tests for model training and related jobs."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from swipewatch.models import estimators
from swipewatch.operators import messages
from swipewatch.operators.features import summarize
from swipewatch.operators.grouping import with_sql_columns
from swipewatch.operators.synthetic import generate_transactions
from swipewatch.operators.validation import InvalidDataset
from swipewatch.plans.inputs import read_clean_transactions
from swipewatch.schema import FEATURES
from swipewatch.settings import TrainingSettings
from swipewatch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    average_precision,
    make_csv_text,
    make_df,
    roc_auc,
    collect_rows,
    make_transaction,
)

LINEAR_ONLY = TrainingSettings(candidates=("logistic_regression",))


@pytest.fixture(scope="module")
def optimum(spark, data_dir):
    """Minimize the L2-regularized, class-balanced log loss by Newton's method; return coefficients and a design matrix builder."""
    data = np.array(collect_rows(read_clean_transactions(spark, data_dir)))
    features, labels = data[:, 1:-1], data[:, -1]
    is_scaled = np.isin(FEATURES, ["time_s", "amount"])
    centers = np.where(is_scaled, features.mean(0), 0)
    scales = np.where(is_scaled, features.std(0), 1)

    def build_design_matrix(raw_features):
        return np.column_stack(
            [(raw_features - centers) / scales, np.ones(len(raw_features))]
        )

    design_matrix = build_design_matrix(features)
    penalty = np.diag([1.0] * 30 + [0.0])
    coefficients = np.zeros(31)
    weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + penalty
        coefficients -= np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probs - labels)) + penalty @ coefficients,
        )
    return coefficients, build_design_matrix


@pytest.fixture(scope="module")
def made_up(spark):
    return generate_transactions(spark, 2000, 80).withColumnRenamed("row_no", "txn_id")


def write_dataset(df, path):
    df.coalesce(1).write.parquet(str(path))
    return str(path)


def test_fit_rejects_single_class_dataset(spark):
    with pytest.raises(ValueError, match="both classes"):
        estimators.fit(
            estimators.LOGISTIC_REGRESSION,
            make_df(spark, "transactions", [make_transaction(1), make_transaction(2)]),
        )


def test_forest_node_table_scores_match_mllib(spark, data_dir):
    clean_df = read_clean_transactions(spark, data_dir)
    settings = TrainingSettings().updated(
        {"random_forest": {"trees": 8, "depth": 6, "lots": 1}}
    )
    train_df, summary = estimators.prepare_tree_training_data(
        clean_df, summarize(clean_df), settings.random_forest, settings.seed
    )
    pipeline = estimators.build_model_pipeline(
        estimators.RANDOM_FOREST, summary, settings
    )
    mllib_model = estimators.FittedPipeline(
        pipeline.fit(
            with_sql_columns(train_df, _weight=f"double(float({summary.class_weight}))")
        )
    )
    exported_model = estimators.fit(estimators.RANDOM_FOREST, clean_df, settings)
    assert not exported_model.nodes.filter("feature = 'Amount'").isEmpty()
    assert_same_rows(
        exported_model.with_probability(clean_df),
        mllib_model.with_probability(clean_df),
        tolerance=1e-12,
    )


def test_newly_trained_forest_scores_in_session_with_observed_metrics(spark):
    synthetic_df = generate_transactions(spark.newSession(), 100, 10)
    synthetic_df.observe(Observation(), F.count("*")).collect()
    settings = TrainingSettings().updated({"random_forest": {"trees": 2, "depth": 1}})
    scored_df = estimators.fit(
        estimators.RANDOM_FOREST, synthetic_df, settings
    ).with_probability(synthetic_df)
    assert (
        scored_df.filter("fraud_probability BETWEEN 0 AND 1").count()
        == synthetic_df.count()
    )


@pytest.mark.parametrize("model_type", ["random_forest", "boosted_trees"])
def test_tree_training_is_deterministic_across_file_layouts(
    spark, tmp_path, made_up, model_type
):
    settings = TrainingSettings().updated(
        {model_type: {"trees": 3, "depth": 4, "max_rows": 1000, "partitions": 2}}
    )
    scored_dfs = []
    for num_files in (1, 16):
        made_up.repartition(num_files).write.parquet(f"{tmp_path}/{num_files}")
        model = estimators.fit(
            model_type, spark.read.parquet(f"{tmp_path}/{num_files}"), settings
        )
        scored_dfs.append(
            model.with_probability(made_up).select("txn_id", "fraud_probability")
        )
    assert_same_rows(*scored_dfs)


@pytest.mark.parametrize(
    ("limit", "legit", "fraud"), [(5000, 1920, 80), (500, 420, 80), (100, 50, 50)]
)
def test_tree_training_sample_is_capped_and_preserves_minority_class(
    made_up, limit, legit, fraud
):
    forest_settings = (
        TrainingSettings().updated({"random_forest": {"max_rows": limit}}).random_forest
    )
    sample_df, summary = estimators.prepare_tree_training_data(
        made_up, summarize(made_up), forest_settings, seed=1
    )
    class_totals_df = (
        with_sql_columns(sample_df, weight=summary.class_weight)
        .groupBy("class_label")
        .agg(F.count("*"), F.sum("weight"))
    )
    assert_same_rows(
        class_totals_df,
        [(0, legit, (legit + fraud) / 2), (1, fraud, (legit + fraud) / 2)],
    )


def make_delivery_csv(start, num_rows):
    return make_csv_text(
        *(
            {"V1": str(n % 2 * 5 + n / 100), "Class": str(n % 2)}
            for n in range(start, start + num_rows)
        )
    )
