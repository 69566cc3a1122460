"""Tests that skew-aware joins match a regular join without sending a hot key to a single task."""

import pytest
from pyspark.sql import functions as F

from swipewatch.operators.joins import lookup_join, salted_join
from swipewatch.session import setting
from tests.support import assert_same_rows, make_df, get_executed_plan, collect_rows

LOOKUP_VALUES = {"hot": 1, "rare": 2, "unused": 3}


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark, many_blocks):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def tables(spark, join_keys):
    lookup_df = make_df(
        spark, "key string, value int", [*LOOKUP_VALUES.items(), (None, 4)]
    )
    return (
        make_df(spark, "id bigint, key string", list(enumerate(join_keys))),
        lookup_df,
    )


def expected_join_rows(join_keys, how):
    return [
        (key, row_id, LOOKUP_VALUES.get(key))
        for row_id, key in enumerate(join_keys)
        if how == "left" or key in LOOKUP_VALUES
    ]


@pytest.mark.parametrize(
    ("dominant", "how"), [("hot", "inner"), ("unknown", "left"), (None, "left")]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, dominant, how):
    join_keys = [dominant] * 600 + ["hot", "rare", "unknown", None]
    result_df = salted_join(
        *tables(spark, join_keys), "key", "id", how, rows_per_salt=10
    )
    assert_same_rows(result_df, expected_join_rows(join_keys, how))
    partition_sizes_df = result_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*"), F.max("value")
    )
    assert (
        max(size for _, size, _ in collect_rows(partition_sizes_df))
        < len(join_keys) / 3
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(10, False), (10_000, True)])
def test_lookup_join_broadcasts_only_within_size_limit(spark, limit, broadcast):
    join_keys = ["hot", "hot", "rare", "unknown", None]
    result_df = lookup_join(*tables(spark, join_keys), "key", "id", "left", limit)
    assert ("BroadcastHashJoin" in get_executed_plan(result_df)) == broadcast
    assert_same_rows(result_df, expected_join_rows(join_keys, "left"))


def test_joins_handle_empty_inputs(spark):
    facts_df, lookup_df = tables(spark, ["hot"])
    assert salted_join(facts_df.limit(0), lookup_df, "key", "id", "left").isEmpty()
    assert_same_rows(
        lookup_join(facts_df, lookup_df.limit(0), "key", "id", "left"),
        [("hot", 0, None)],
    )
