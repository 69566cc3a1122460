"""Test physical plan properties that determine query scalability."""

import re

import pytest

from swipewatch.plans import datasets, drift, evaluation, monitoring, payloads, scoring
from swipewatch.session import repartition_if_small
from swipewatch.sources.tables import read_table
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [scoring.batch_score_linear, datasets.stratified_split, datasets.class_weights],
)
def test_row_wise_queries_have_no_shuffle_join_or_python_udf(spark, data_dir, query):
    assert not re.search(
        "Exchange|Join|Python|Arrow", get_executed_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [payloads.display_predictions, payloads.validate_payloads, drift.mean_shift_drift],
)
def test_payloads_are_parsed_in_a_single_generate_node(spark, data_dir, query):
    plan_nodes = get_executed_plan(query(spark, data_dir)).splitlines()
    assert ["Generate" in node for node in plan_nodes if "from_json" in node] == [True]


def test_forest_udf_is_evaluated_once_per_row(spark, data_dir):
    alerts_df = scoring.batch_score_forest(spark, data_dir).filter(
        "predicted_class = 1"
    )
    assert get_executed_plan(alerts_df).count("ArrowEvalPython") == 1


def test_log_metrics_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(monitoring.error_counts(spark, data_dir))
    assert (
        "PushedFilters: [In(status" in plan
        and "ReadSchema: struct<request_id:string,status:string>" in plan
    )


@pytest.mark.parametrize("query", [evaluation.roc_auc, evaluation.average_precision])
def test_ranking_metrics_scan_scores_once_without_joins(spark, data_dir, query):
    result_df = query(spark, data_dir)
    result_df.collect()
    plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_repartitions_only_scans_with_low_parallelism(spark, data_dir, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    repartition_if_small(read_table(spark, data_dir, "transactions")).write.parquet(
        f"{tmp_path}/wide"
    )
    repartitioned_df = spark.read.parquet(f"{tmp_path}/wide")
    assert (
        len(repartitioned_df.inputFiles()) == parallelism
        and repartition_if_small(repartitioned_df) is repartitioned_df
    )
