"""Near-duplicate detection using SimHash fingerprints and a similarity join on per-segment bit counts.

Counting the set bits in each two-bit segment maps a fingerprint to a 32-dimensional point. Flipping a bit moves the
point by one along one axis, so the Manhattan distance between two points is a lower bound on their fingerprints'
Hamming distance. Candidate pairs are found by bucketing points into grid cells, then verified on the fingerprints.

Bit counts cluster around their mean, so cells as wide as the distance threshold would put all points in a few cells.
Instead, the axes are assigned to groups round-robin. Two points within the threshold differ in at most ``max_distance``
groups, so they share a unit cell in at least one of the grids formed by excluding that many groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from swipewatch.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from swipewatch.llm.batches import map_groups, map_text_column, unique_column_name
from swipewatch.llm.components import EDGE_SCHEMA, connected_components, union_sets
from swipewatch.llm.text import WordBatch
from swipewatch.operators.grouping import aggregate
from swipewatch.session import materialize_as_table

_SEED = 42
_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same bit count: 1/16 for zero, 4/16 for one and 1/16 for two.
_SEGMENT_COLLISION_PROBABILITY = 6 / 16
# Use more, finer grids until a random point is expected to share its cell with at most this many others.
_TARGET_CELL_SIZE = 64
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    keep_text: bool = True,
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A fingerprint bit is set if
    it is set in more than half of the XXH64 hashes of the full text's ASCII-lowercased shingles. A text shorter than
    ``shingle_words`` words forms one shingle. Null texts and texts without words have fingerprint zero and are matched
    normally. Duplicate rows are preserved and share a component. Rows with null ids still form edges, but
    ``component_id`` is null only if every id in the component is null. Empty input returns an empty result. If
    ``keep_text`` is false, the text column is dropped early and is neither materialized nor shuffled.
    """
    hashed_df = documents.withColumn(
        "fingerprint", compute_simhash(documents, shingle_words)
    )
    hashed_df = materialize_as_table(
        hashed_df if keep_text else hashed_df.drop("text"), "fingerprints"
    )
    labels_df = _with_representative(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least")),
        max_distance,
    )
    joined_df = hashed_df.drop("component_id").join(
        labels_df.toDF("fingerprint", "component_id"), "fingerprint"
    )
    return joined_df.to(
        hashed_df.drop("component_id")
        .withColumn("component_id", F.col("doc_id"))
        .schema
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per ``group_near_duplicates`` component, keeping the minimum ``doc_id``.

    Null ids sort last. Ties on id are broken by a hash of the text, and only one copy of identical rows is kept.
    """
    hash_col = unique_column_name(documents, "fingerprint")
    row_id_col = unique_column_name(documents, "row_no")
    temp_columns = {
        hash_col: compute_simhash(documents, shingle_words),
        row_id_col: F.monotonically_increasing_id(),
    }
    hashed_df = materialize_as_table(
        documents.withColumns(temp_columns), "fingerprints"
    )
    sort_key = F.struct(
        F.isnull("doc_id"),
        "doc_id",
        F.xxhash64("text"),
        F.col(row_id_col).alias("row_no"),
    )
    min_keys_df = hashed_df.groupBy(F.col(hash_col).alias("fingerprint")).agg(
        F.min(sort_key).alias("least")
    )
    ids_df = (
        _with_representative(min_keys_df, max_distance)
        .select(F.col("leader.row_no").alias(row_id_col))
        .distinct()
    )
    return hashed_df.join(ids_df, row_id_col, "left_semi").drop(*temp_columns)


def compute_simhash(documents: DataFrame, shingle_words: int) -> Column:
    """Return the SimHash of each document's text as a signed 64-bit integer."""
    return map_text_column(
        documents, partial(_simhash_batch, shingle_words), "long", "text"
    )


def _simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    data, bounds = words.packed()
    joined = np.insert(data, bounds[1:], ord(" ")).tobytes()
    bounds = bounds + np.arange(len(bounds))
    word_counts = np.diff(words.offsets)
    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row = offsets_to_segment_ids(lengths_to_offsets(counts))
    first_word = concat_ranges(words.offsets[:-1], counts)
    starts = bounds[first_word]
    ends = bounds[first_word + np.minimum(word_counts, shingle_words)[row]] - 1
    shingles = zip(memoryview(starts), memoryview(ends))
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], _SEED) for start, end in shingles),
        "<u8",
        len(row),
    )
    # Building a histogram for each of the eight bytes is much cheaper than counting all 64 bits individually.
    hists = (
        np.bincount(row * 256 + byte, minlength=len(texts) * 256)
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [hist.reshape(-1, 256).astype(np.float64) @ _BYTE_BITS for hist in hists]
    )
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _with_representative(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the minimum value of ``least`` in its connected component."""
    fingerprints = materialize_as_table(fingerprints, "distinct")
    roots_df = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    nodes_df = fingerprints.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives_df = materialize_as_table(
        nodes_df.groupBy("root").agg(F.min("least").alias("leader")), "leaders"
    )
    return materialize_as_table(
        nodes_df.join(representatives_df, "root").select("fingerprint", "leader"),
        "members",
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 512
) -> DataFrame:
    """Return (``node``, ``root``) edges that transitively connect distinct fingerprints within ``max_distance``.

    Each cell emits one edge per connected point instead of every pair. Skewed cells with more than ``block_size``
    points are salted into blocks of about that size, and each pair of blocks is compared in a separate tile.
    """
    if not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_SEGMENTS - 1}.")
    grids = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in grid_masks(fingerprints.count(), max_distance)
        )
    )
    points_df = fingerprints.select(
        "fingerprint", _encode_segment_counts(F.col("fingerprint")).alias("point")
    )
    cells_df = points_df.select("*", F.explode(grids).alias("grid"))
    cells_df = cells_df.selectExpr(
        "fingerprint", "point", "xxhash64(grid, point & grid) AS cell"
    )
    skewed_df = aggregate(
        cells_df, ["cell"], f"int(ceil(count(*) / {block_size})) AS blocks"
    ).filter("blocks > 1")
    tiled_df = (
        cells_df.join(materialize_as_table(skewed_df, "crowded"), "cell", "left")
        .fillna(1, ["blocks"])
        .selectExpr(
            "*",
            "int(pmod(xxhash64(fingerprint), blocks)) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "point",
            "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
        )
    )
    return map_groups(tiled_df, "tile", partial(_link_tiles, max_distance), EDGE_SCHEMA)


def _encode_segment_counts(bits: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01 or 11), so Manhattan distance becomes Hamming distance."""
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the axes that the grid partitions on."""
    num_groups = min(max_distance + 2, _NUM_SEGMENTS)
    while (
        num_groups < _NUM_SEGMENTS // 2
        and num_points
        * _SEGMENT_COLLISION_PROBABILITY
        ** (_NUM_SEGMENTS * (1 - max_distance / num_groups))
        > _TARGET_CELL_SIZE
    ):
        num_groups += 1
    masks = (
        sum(
            0b11 << 2 * axis
            for axis in range(_NUM_SEGMENTS)
            if axis % num_groups not in excluded_groups
        )
        for excluded_groups in combinations(range(num_groups), max_distance)
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _link_tiles(max_distance: int, tiles: pa.RecordBatch) -> Iterator[dict]:
    tile_ids, points, bits = (
        tiles[name].to_numpy().view(np.uint64)
        for name in ("tile", "point", "fingerprint")
    )
    nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(tile_ids))
    offset = 0
    while len(left):
        offset += 1
        left = left[: np.searchsorted(left, len(tile_ids) - offset)]
        left = left[tile_ids[left] == tile_ids[left + offset]]
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        union_sets(roots, node_indices[verified], node_indices[verified + offset])
    has_parent = roots != np.arange(len(nodes))
    yield {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
