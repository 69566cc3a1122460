"""Alert explanations using Shapley values: each feature's contribution to the difference between a row's score and
the mean score of all rows scored in the same batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.sql import array, double, text
from swipewatch.models import trees
from swipewatch.models.bundle import Bundle
from swipewatch.models.forest import broadcast_trees
from swipewatch.operators.grouping import with_sql_columns
from swipewatch.schema import FEATURE_NAMES, FEATURES, TXN_ID


def explain_linear_alerts(
    scorable_df: DataFrame, bundle: Bundle, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features for each linear model alert, ranked by ``contribution`` to the log-odds."""
    model = bundle.model
    means = scorable_df.selectExpr(*(f"avg({column})" for column in FEATURES)).first()
    weight, mean, scale = (
        f"{array(map(double, values))}[place]"
        for values in (model.weights, means, model.scales)
    )
    contributions = f"transform({array(FEATURES)}, (value, place) -> {weight} * (value - {mean}) / {scale})"
    alerts_df = bundle.score(scorable_df).filter("predicted_class = 1")
    return _rank_contributions(
        with_sql_columns(alerts_df, contributions=contributions), [TXN_ID], top_n
    )


def explain_forest_alerts(
    scorable_df: DataFrame, bundle: Bundle, top_n: int = len(FEATURES)
) -> DataFrame:
    """Return the ``top_n`` features for each forest alert, ranked by exact ``contribution`` to the probability.

    At a split on an excluded feature, both branches are weighted by the fraction of scored rows that took them.
    An alert's 30 contributions and ``base_value`` (the mean probability) sum to its ``fraud_probability``.
    """
    forest, base_value_sums = bundle.model, []

    def sum_shapley_values(trees_broadcast: Broadcast) -> Column:
        visits = _count_leaf_visits(scorable_df, trees_broadcast)
        node_probabilities = np.concatenate(
            [tree.share for tree in trees_broadcast.value]
        )
        base_value_sums.append(
            node_probabilities
            @ visits
            * len(trees_broadcast.value)
            / max(visits.sum(), 1)
        )
        paths = broadcast_trees(
            scorable_df.sparkSession,
            trees.build_leaf_paths(trees_broadcast.value, visits),
        )

        @F.arrow_udf("array<double>")
        def shapley_values_udf(*columns: pa.Array) -> pa.Array:
            values = trees.compute_shapley_values(
                paths.value, trees.to_feature_matrix(columns)
            )
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(values)), values.T.ravel()
            )

        return shapley_values_udf.asNondeterministic()(*FEATURES)

    alerts_df = bundle.score(scorable_df).filter("predicted_class = 1")
    sums_df = forest.with_total(
        alerts_df,
        "sums",
        sum_shapley_values,
        lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
    )
    contributions_df = with_sql_columns(
        sums_df,
        contributions=f"transform(sums, total -> total / {forest.tree_count})",
        base_value=double(sum(base_value_sums) / forest.tree_count),
    )
    return _rank_contributions(
        contributions_df, [TXN_ID, "fraud_probability", "base_value"], top_n
    )


def _count_leaf_visits(
    scorable_df: DataFrame, trees_broadcast: Broadcast
) -> np.ndarray:
    """Count the rows that end at each node. Tasks pre-aggregate, so the result size depends only on the trees."""

    def count_partition_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(node_count, np.int64)
        for batch in batches:
            visits += trees.count_leaf_visits(
                trees_broadcast.value, trees.to_feature_matrix(batch.columns)
            )
        yield pa.record_batch(
            {"node": np.flatnonzero(visits), "visits": visits[visits > 0]}
        )

    node_count = sum(len(tree.share) for tree in trees_broadcast.value)
    partial_counts_df = scorable_df.select(*FEATURES).mapInArrow(
        count_partition_visits, "node bigint, visits bigint"
    )
    visit_counts = (
        partial_counts_df.groupBy("node").agg(F.sum("visits").alias("visits")).toArrow()
    )
    return np.bincount(
        visit_counts["node"].to_numpy(),
        visit_counts["visits"].to_numpy(),
        minlength=node_count,
    )


def _rank_contributions(
    df: DataFrame, keep_columns: list[str], top_n: int
) -> DataFrame:
    """Explode the ``top_n`` largest ``contributions`` into ranked rows, breaking ties by feature order."""
    sorted_expr = "sort_array(transform(contributions, (part, place) -> struct(part, -place AS earliness)), false)"
    return df.selectExpr(
        *keep_columns, f"posexplode(slice({sorted_expr}, 1, {top_n})) AS (place, entry)"
    ).selectExpr(
        *keep_columns,
        "place + 1 AS rank_no",
        f"{array(map(text, FEATURE_NAMES))}[-entry.earliness] AS feature",
        "entry.part AS contribution",
    )
