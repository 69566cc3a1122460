"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import unique_column_name
from swipewatch.llm.text import word_count
from swipewatch.operators.ordered import assign_blocks_by_range, with_row_number
from swipewatch.session import materialize_as_table

WeightFunction = Callable[[DataFrame], DataFrame]

_BROADCAST_BYTES = 32 << 20
_RATE_ROW_BYTES = 100
_DRAW_BITS = 53


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name (which may be None). Unlisted sources get ``default``."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        return sources_df.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        ).fillna(default, ["weight"])

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        order_by = ["unnamed", "source"]
        blocks_df = assign_blocks_by_range(
            sources_df.withColumn("unnamed", F.isnull("source")), [], order_by
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return with_row_number(blocks_df, [], order_by, "place").withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        )

    return assign_weights


def compute_sampling_rates(
    documents_df: DataFrame,
    weight_func: WeightFunction,
    total_share: float = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Compute ``source_size`` (in words), ``weight``, ``target`` (in words) and sampling ``rate`` for each ``source``.

    A budget of ``total_share`` times the total word count is allocated by weight. Each target is capped at ``max_rate``
    times the source's size, and the excess is redistributed by weight until no source exceeds its cap. Null is treated
    as a regular source. A source with no words or no positive weight gets a target and rate of 0.
    """
    if total_share < 0 or max_rate < 0:
        raise ValueError("total_share and max_rate must not be negative.")
    sizes_df = materialize_as_table(
        documents_df.groupBy("source").agg(
            F.sum(word_count("text")).alias("source_size")
        ),
        "sizes",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources_df = materialize_as_table(
        weight_func(sizes_df).select("source", "source_size", weight.alias("weight")),
        "sources",
    )
    max_target = F.col("source_size") * float(max_rate)
    # Increasing words_per_weight can only cap more sources, so the loop terminates, in practice within a few passes.
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = max_target < F.col("weight") * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_target)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count
    target = F.least(max_target, F.col("weight") * words_per_weight)
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(max_rate)),
    )
    return sources_df.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    documents_df: DataFrame, rates_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the columns from ``compute_sampling_rates`` and ``copies``, the rate stochastically rounded to an integer.

    Rounding uses a hash of ``seed`` and the nullable ``doc_id`` and ``text`` columns. Results are therefore stable
    across reruns and partitionings, duplicate rows get the same count, and documents of any length are sampled whole.
    Empty input returns an empty DataFrame.
    """
    join_key = unique_column_name(documents_df, "rated_source")
    estimated_bytes = (
        rates_df.selectExpr(
            f"sum(coalesce(octet_length(source), 0) + {_RATE_ROW_BYTES}L)"
        ).first()[0]
        or 0
    )
    rates_df = rates_df.withColumnRenamed("source", join_key)
    # Above the broadcast threshold the join shuffles, and adaptive query execution splits skewed sources.
    lookup_df = (
        F.broadcast(rates_df) if estimated_bytes <= _BROADCAST_BYTES else rates_df
    )
    joined_df = (
        documents_df.drop(*rates_df.columns)
        .join(lookup_df, F.col("source").eqNullSafe(F.col(join_key)))
        .drop(join_key)
    )
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)
        / 2.0**_DRAW_BITS
    )
    return joined_df.withColumn(
        "copies", F.floor("rate") + (uniform_sample < F.col("rate") % 1).cast("long")
    )


def mix(documents_df: DataFrame, rates_df: DataFrame, seed: int = 0) -> DataFrame:
    """Resample the corpus, emitting each document ``copies`` times (see ``with_copy_counts``) with its original columns."""
    packed_df = documents_df.select(
        "doc_id", "text", "source", F.struct("*").alias("given")
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        with_copy_counts(packed_df, rates_df, seed)
        .select("given", repeats)
        .select("given.*")
    )
