"""A random forest stored as a DataFrame of nodes.

Traversing hundreds of trees is the only per-row step that is inefficient with Spark expressions: nested ``CASE``
expressions generate megabytes of code, and joins shuffle one record per row and tree at every level. Instead, the
trees are broadcast and applied to Arrow batches.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.models import trees
from swipewatch.schema import FEATURE_NAMES, FEATURES
from swipewatch.session import materialize

cloudpickle.register_pickle_by_value(trees)

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature",
    "split_value",
    "left_no",
    "right_no",
    "fraud_share",
)

# At 32 bytes per node this is 64 MB, enough for 200 full trees of depth 12.
MAX_BROADCAST_NODES = 2_000_000


class Forest:
    """A random forest classifier that predicts the mean leaf ``fraud_share`` across its trees.

    Each tree's root is its smallest ``node_no``. Rows go to ``left_no`` if ``feature <= split_value`` and to
    ``right_no`` otherwise. A node is a leaf if any of those four columns is null.
    """

    def __init__(
        self, nodes: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
    ):
        self.nodes = nodes.select(*NODE_COLUMNS)
        self._limit = max_broadcast_nodes

    @cached_property
    def _groves(self) -> list[tuple[Broadcast, int]]:
        """One ``(broadcast, tree count)`` pair per batch of trees. A forest within the node limit is a single batch."""
        spark = self.nodes.sparkSession
        tree_batches = _load_tree_batches(self.nodes, self._limit)
        broadcasts = [
            (broadcast_trees(spark, batch), len(batch))
            for batch in tree_batches
            if batch
        ]
        if not broadcasts:
            raise ValueError("A forest needs at least one tree.")
        return broadcasts

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return sum(count for _, count in self._groves)

    def release(self) -> None:
        """Unpersist the trees on the executors. The broadcasts are cleaned up once no DataFrame references them."""
        for broadcast, _ in vars(self).pop("_groves", ()):
            broadcast.unpersist()

    def with_total(
        self,
        transactions: DataFrame,
        output_col: str,
        compute_partial_sum: Callable[[Broadcast], Column],
        add: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add a column that sums per-tree values across the forest. A large forest takes one pass per broadcast."""
        (first_broadcast, _), *remaining_broadcasts = self._groves
        result = transactions.withColumn(
            output_col, compute_partial_sum(first_broadcast)
        )
        for broadcast, _ in remaining_broadcasts:
            result = result if result.isStreaming else materialize(result)
            result = result.withColumn(
                output_col, add(F.col(output_col), compute_partial_sum(broadcast))
            )
        return result

    def with_probability(
        self, transactions: DataFrame, output_col: str = "fraud_probability"
    ) -> DataFrame:
        """Add a fraud probability column to a batch or streaming DataFrame. Features must be finite."""
        summed_df = self.with_total(
            transactions, output_col, _sum_tree_predictions, lambda acc, x: acc + x
        )
        return summed_df.withColumn(output_col, F.col(output_col) / self.tree_count)


class _PickleByValue:
    """A wrapper that serializes ``value`` with its class definitions and unpickles as ``value`` itself."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_trees(
    spark: SparkSession, value: list[trees.Tree] | list[trees.LeafPaths]
) -> Broadcast:
    """Broadcast trees or leaf paths so that executors can use them without having this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _sum_tree_predictions(grove: Broadcast) -> Column:
    @F.arrow_udf("double")
    def sum_probabilities(*columns: pa.Array) -> pa.Array:
        return pa.array(
            trees.sum_leaf_probabilities(grove.value, trees.to_feature_matrix(columns))
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer re-evaluating it for a later filter.
    return sum_probabilities.asNondeterministic()(*FEATURES)


def _load_tree_batches(nodes: DataFrame, max_nodes: int) -> Iterator[list[trees.Tree]]:
    """Collect trees in batches of at most ``max_nodes`` nodes, bisecting the ``tree_no`` range until a batch fits."""
    table = nodes.limit(max_nodes + 1).toArrow()
    if table.num_rows <= max_nodes:
        nodes_by_tree: dict[int, dict[int, list]] = {}
        for tree_no, node_no, *node in zip(*table.to_pydict().values()):
            nodes_by_tree.setdefault(tree_no, {})[node_no] = node
        yield [_build_tree(nodes_by_tree[tree_no]) for tree_no in sorted(nodes_by_tree)]
        return
    min_tree_no, max_tree_no = nodes.selectExpr("min(tree_no)", "max(tree_no)").first()
    if min_tree_no == max_tree_no:
        raise ValueError(
            f"Tree {min_tree_no} alone has more than {max_nodes} nodes; raise max_broadcast_nodes."
        )
    in_lower_half = F.col("tree_no") <= (min_tree_no + max_tree_no) // 2
    yield from _load_tree_batches(nodes.filter(in_lower_half), max_nodes)
    yield from _load_tree_batches(nodes.filter(~in_lower_half), max_nodes)


def _build_tree(nodes: dict[int, list]) -> trees.Tree:
    queue, flat_nodes = [(min(nodes), 0)], []
    for index, (node_no, depth) in enumerate(queue):
        if index >= len(nodes):
            raise ValueError("The nodes do not form a tree.")
        feature, split_value, left, right, fraud_share = nodes[node_no]
        if None in (feature, split_value, left, right):
            flat_nodes.append((0, math.inf, index, fraud_share))
        else:
            flat_nodes.append(
                (FEATURE_NAMES.index(feature), split_value, len(queue), fraud_share)
            )
            queue += [(left, depth + 1), (right, depth + 1)]
    return trees.Tree(*map(np.array, zip(*flat_nodes)), depth=queue[-1][1])
