"""Skew-resistant window computations that avoid processing a whole group in one task.

A window such as ``sum(x) OVER (PARTITION BY key ORDER BY position)`` sorts each key's rows in a single task, which
fails on heavily skewed keys. These operators use a parallel prefix scan instead. Rows are split into ordered ranges
(*blocks*) of similar size. Each block is aggregated, the aggregates are accumulated (one row per block, so this is
cheap), and each block is then processed independently, starting from the total of the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipewatch.session import materialize

BLOCK_COLUMN = "_block"

_IS_ROW_COLUMN = "_is_row"
_BLOCKS_PER_PARTITION = 16
_SAMPLES_PER_BLOCK = 20
_MAX_BLOCKS = 1 << 16


def with_bucket(
    df: DataFrame, value_expr: str, bounds: Sequence[float], output_column: str
) -> DataFrame:
    """Add a bucket index: the number of ``bounds`` at or below ``value_expr``, found by binary search.

    ``bounds`` must be finite and strictly increasing.
    """
    if not bounds:
        return df.withColumn(output_column, F.lit(0))
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise treat them as distinct.
    splits = [-math.inf, *(bound + 0.0 for bound in bounds), math.inf]
    bucketizer = Bucketizer(
        splits=splits,
        inputCol="_searched",
        outputCol=output_column,
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_searched", F.expr(f"double({value_expr}) + 0D"))
    )
    return bucketed_df.withColumn(output_column, F.col(output_column).cast("int")).drop(
        "_searched"
    )


def assign_blocks_by_quantile(
    df: DataFrame, column: str, like: DataFrame | None = None
) -> DataFrame:
    """Assign blocks by the quantiles of a numeric ``column``. Intended for values that are unique within a group.

    Quantiles are estimated from a bounded sample. Pass ``like`` to sample a DataFrame that is cheaper to compute.
    The quantiles only balance block sizes and do not affect results.
    """
    values_df = (df if like is None else like).select(F.col(column).cast("double"))
    block_count = _get_block_count(df.sparkSession)
    sample_size = block_count * _SAMPLES_PER_BLOCK
    sample = np.sort(
        values_df.sample(sample_size / max(values_df.count(), sample_size), seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    bounds = np.unique(
        sample[np.isfinite(sample)][:: max(len(sample) // block_count, 1)]
    )
    return with_bucket(df, column, bounds.tolist(), BLOCK_COLUMN)


def assign_blocks_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign blocks by range partitioning on arbitrary columns, which also splits large ties in the leading columns.

    Range boundaries are sampled, so the result is materialized to keep blocks consistent across downstream reads.
    """
    return materialize(_range_partition(df, keys, order_by))


def with_preceding_aggregates(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    start: DataFrame | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running sums and maxima per group, ordered by ``order_by`` and excluding the current row.

    ``blocked_df`` is read twice and must have a non-null ``BLOCK_COLUMN`` that is non-decreasing in ``order_by``.
    ``sums`` and ``maxima`` map output column names to SQL expressions. With no preceding rows, sums are 0 and maxima
    are null. To resume from earlier data, pass ``start`` with the ``keys`` and the aggregates accumulated so far.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    direction = F.desc_nulls_first if descending else F.asc_nulls_first

    def accumulate(
        df: DataFrame, partition_columns: Sequence[str], *sort_columns: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(
            *map(direction, sort_columns)
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in agg_funcs.items()
            }
        )

    rows_df = blocked_df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {**sums, **maxima, _IS_ROW_COLUMN: "true"}.items()
        }
    )
    totals_df = rows_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    if start is not None:
        totals_df = totals_df.unionByName(start, allowMissingColumns=True)
    # Prepend each block's initial values as a seed row to avoid a join or broadcast.
    seeded_df = rows_df.unionByName(
        accumulate(totals_df, keys, BLOCK_COLUMN), allowMissingColumns=True
    )
    result_df = (
        accumulate(seeded_df, [BLOCK_COLUMN, *keys], _IS_ROW_COLUMN, *order_by)
        .filter(_IS_ROW_COLUMN)
        .drop(_IS_ROW_COLUMN)
    )
    return result_df.fillna(0, list(sums)) if sums else result_df


def with_row_number(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1, or continue from the group's ``output_column`` value in ``start``."""
    return with_preceding_aggregates(
        blocked_df, keys, order_by, sums={output_column: "1L"}, start=start
    ).withColumn(output_column, F.col(output_column) + 1)


def with_change_flag(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Flag each group's first row and every row where the non-null ``column`` differs from the previous row."""
    previous_row_agg = {"_previous": f"struct({', '.join(order_by)}, {column})"}
    lagged_df = with_preceding_aggregates(
        blocked_df, keys, order_by, maxima=previous_row_agg
    )
    return lagged_df.withColumn(
        output_column, F.expr(f"{column} IS DISTINCT FROM _previous.{column}")
    ).drop("_previous")


def collapse_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same non-null ``column`` value into one row (gaps and islands).

    Returns the keys, a 1-based ``run_no``, ``column``, ``n_rows``, and ``first`` and ``last`` (``order_by`` structs).
    """
    window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order_by)
    # A segment (``_piece``) is the part of a run within one block. Keep only its first and last rows.
    boundaries_df = (
        _range_partition(df, keys, order_by)
        .withColumns(
            {
                "_place": F.row_number().over(window),
                "_opens": ~F.col(column).eqNullSafe(F.lag(column).over(window)),
                "_closes": ~F.col(column).eqNullSafe(F.lead(column).over(window)),
            }
        )
        .filter("_opens OR _closes")
    )
    sort_key = F.struct(*order_by)
    segments_df = materialize(
        boundaries_df.withColumn(
            "_piece",
            F.count_if("_opens").over(
                Window.partitionBy(*keys, BLOCK_COLUMN).orderBy("_place")
            ),
        )
        .groupBy(*keys, BLOCK_COLUMN, "_piece", column)
        .agg(
            F.expr("max(_place) - min(_place) + 1L AS n_rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    # Only a block's first segment can continue a run, so per-block aggregates are enough to number all runs.
    block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(block_window)).cast("int")
    )
    offsets_df = (
        segments_df.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("_pieces"),
            F.min_by(column, "_piece").alias("_opening"),
            F.max_by(column, "_piece").alias("_closing"),
        )
        .withColumn("_begun", F.col("_pieces") - continues_run)
        .select(
            *keys,
            BLOCK_COLUMN,
            (F.sum("_begun").over(block_window) - F.col("_pieces")).alias("_offset"),
        )
    )
    return (
        segments_df.join(offsets_df, [*keys, BLOCK_COLUMN])
        .groupBy(*keys, F.expr("_offset + _piece").alias("run_no"), column)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def _get_block_count(spark: SparkSession) -> int:
    """Return the block count, using several blocks per shuffle partition so hashing distributes them evenly."""
    partition_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(
        _BLOCKS_PER_PARTITION
        * int(partition_count or spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_BLOCKS,
    )
