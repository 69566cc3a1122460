"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

Each unit vector is split into two subvectors that are quantised separately, and the pair of centroids identifies its
*cell*. Two small codebooks therefore yield a large number of cells. A query uses a heap to probe cells in order of
summed subvector distance, and the entries in those cells are reranked exactly. The probe depth is calibrated against
brute-force search.

Entries are ordered by cell and partitioned into *shards* of similar size, so a large cell spans several shards. Each
query is routed only to the shards that contain the cells it probes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.sql import is_finite
from swipewatch.llm.arrays import (
    to_list_array,
    mark_group_starts,
    lengths_to_offsets,
    concat_ranges,
)
from swipewatch.llm.batches import map_batches
from swipewatch.session import materialize_as_table

# At this many centroids per subvector, the collected and broadcast cell sizes take 8 MB.
_MAX_CENTROIDS = 1024
_ROWS_PER_CELL = 16
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexSettings:
    """Codebooks are fitted on at most ``sample_rows`` vectors and the probe depth is calibrated on ``trial_queries``;
    both are sampled by hash. Each task reranks about ``shard_rows`` entries for about ``block_queries`` queries.
    """

    sample_rows: int = 16_384
    trial_queries: int = 200
    shard_rows: int = 8_192
    block_queries: int = 4_096


class CellLayout(NamedTuple):
    """The two subvector ``codebooks`` and, in ``starts``, each cell's offset when entries are ordered by cell."""

    codebooks: list[np.ndarray]
    starts: np.ndarray

    def walk(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield the non-empty cells in ascending order of summed squared subvector distance."""
        distances = [
            _distances(subvector, codebook)[0]
            for subvector, codebook in zip(
                _split_subvectors(unit_vector[None]), self.codebooks
            )
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        starts = memoryview(self.starts)
        while heap:
            _, row, column = heapq.heappop(heap)
            cell = rows[row] * len(columns) + columns[column]
            if starts[cell] < starts[cell + 1]:
                yield cell
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )


class MultiIndex:
    """An inverted multi-index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is excluded, both as an entry and as a query, if its id is null or if its vector is null, is all zeros, has a
    null or non-finite component, or does not have the most common dimension. Duplicate rows are indexed separately.
    Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._settings = settings
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        self._length, self.size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        entries = self._fitting(vectors)
        sample = _to_unit_vectors(
            _sample_by_hash(entries, settings.sample_rows, self.size)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        num_centroids = min(
            math.ceil(math.sqrt(self.size / _ROWS_PER_CELL)),
            _MAX_CENTROIDS,
            len(sample),
        )
        codebooks = (
            [
                _fit_codebook(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            ]
            if self.size
            else []
        )

        schema = "vec_id long, embedding array<double>, cell int"
        self._entries = materialize_as_table(
            map_batches(entries, partial(_assign_cells, codebooks), schema), "entries"
        )
        cell_counts = self._entries.groupBy("cell").count().toArrow()
        cell_sizes = np.bincount(
            cell_counts["cell"].to_numpy(),
            cell_counts["count"].to_numpy(),
            num_centroids**2,
        ).astype(np.int64)
        self.cell_count = len(cell_counts)
        self._cells = vectors.sparkSession.sparkContext.broadcast(
            CellLayout(codebooks, lengths_to_offsets(cell_sizes))
        )

    def search(self, queries: DataFrame, k: int, depth: int | None) -> DataFrame:
        """Return the ``k`` nearest entries in each query's closest ``depth`` cells; None searches by brute force.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision cosine ``score``. Ties are
        broken by the smaller id. Entries with the query's own id are excluded, and queries are deduplicated. If fewer
        than ``k`` other entries exist, all are returned; with no entries or no queries the result is empty.
        """
        return self._nearest(self._fitting(queries), k, depth).select(
            "query_id", "rank", "vec_id", "score"
        )

    def depth_for_recall(self, k: int, recall: float) -> int:
        """Estimate how many cells to probe to reach the target ``recall`` at ``k``, using a sample of the entries."""
        trials = materialize_as_table(
            _sample_by_hash(
                self._entries.drop("cell"), self._settings.trial_queries, self.size
            ),
            "trials",
        )
        ground_truth = (
            self._nearest(trials, k, None)
            .groupBy("query_no")
            .agg(F.collect_list("cell").alias("cells"))
        )
        depths_df = map_batches(
            _with_query_key(trials).join(ground_truth, "query_no"),
            partial(_measure_probe_depths, self._cells),
            "depth int",
        )
        depths = depths_df.toArrow()["depth"].to_numpy()
        return int(np.quantile(depths, recall, method="higher")) if len(depths) else 1

    def _fitting(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self._length
        )

    def _nearest(self, queries: DataFrame, k: int, depth: int | None) -> DataFrame:
        shard_rows = self._settings.shard_rows
        queries = _with_query_key(queries)
        num_blocks = math.ceil(queries.count() / self._settings.block_queries) or 1
        # Probe at least k + 1 cells, since one may contain only the query itself.
        route_fn = partial(
            _route_queries, self._cells, shard_rows, depth and max(depth, k + 1)
        )
        schema = "query_no long, vec_id long, embedding array<double>, shard long, cells array<int>"
        probes = map_batches(queries, route_fn, schema)
        probes = probes.withColumn(
            "block", F.pmod("query_no", F.lit(num_blocks)).cast("int")
        )
        salted = self._entries.withColumn("salt", F.xxhash64("vec_id"))
        schema = "vec_id long, embedding array<double>, cell int, shard long"
        entries = map_batches(
            salted, partial(_assign_shards, self._cells, shard_rows), schema
        )
        entries = entries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        cogrouped = probes.groupBy("shard", "block").cogroup(
            entries.groupBy("shard", "block")
        )
        schema = "query_no long, query_id long, vec_id long, cell int, score double"
        candidates = cogrouped.applyInArrow(
            lambda shard_probes, shard: _rerank(k, shard_probes, shard), schema
        )
        rank_window = Window.partitionBy("query_id", "query_no").orderBy(
            F.desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Index ``vectors`` and search at the probe depth needed for the target ``recall``; see ``MultiIndex``."""
    index = MultiIndex(vectors, settings)
    return index.search(queries, k, index.depth_for_recall(k, recall))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    all_finite = f"forall(embedding, part -> {is_finite('part')})"
    return typed.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, part -> part != 0)"
    )


def _with_query_key(queries: DataFrame) -> DataFrame:
    return queries.distinct().withColumn("query_no", F.xxhash64("vec_id", "embedding"))


def _sample_by_hash(entries: DataFrame, sample_rows: int, total_rows: int) -> DataFrame:
    """Return the rows with the smallest hashes. A prefilter drops most others, so few reach the final task."""
    hash_fraction = (
        F.xxhash64("embedding", "vec_id").bitwiseAND((1 << 53) - 1) / 2.0**53
    )
    return (
        entries.filter(hash_fraction * total_rows < 2 * sample_rows + 100)
        .orderBy(hash_fraction)
        .limit(sample_rows)
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    matrix = (
        embeddings.flatten()
        .to_numpy()
        .reshape(len(embeddings), -1 if len(embeddings) else 0)
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)


def _distances(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting the subvector's squared norm, which is the same for all."""
    return (codebook * codebook).sum(axis=1) - 2 * subvectors @ codebook.T


def _fit_codebook(subvectors: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised from the first rows of a randomly ordered sample."""
    codebook = subvectors[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _distances(subvectors, codebook).argmin(axis=1)
        sums = np.zeros_like(codebook)
        np.add.at(sums, assignments, subvectors)
        counts = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.divide(sums, counts, out=codebook, where=counts > 0)
    return codebook


def _assign_cells(codebooks: list[np.ndarray], batch: pa.RecordBatch) -> Iterator[dict]:
    subspaces = _split_subvectors(_to_unit_vectors(batch["embedding"]))
    row, column = (
        _distances(subvectors, codebook).argmin(axis=1)
        for subvectors, codebook in zip(subspaces, codebooks)
    )
    yield {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "cell": row * len(codebooks[1]) + column,
    }


def _assign_shards(
    cells: Broadcast, shard_rows: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    starts = cells.value.starts
    cell_ids = batch["cell"].to_numpy()
    positions = starts[cell_ids] + batch["salt"].to_numpy() % (
        starts[cell_ids + 1] - starts[cell_ids]
    )
    yield {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "cell": cell_ids,
        "shard": positions // shard_rows,
    }


def _route_queries(
    cells: Broadcast, shard_rows: int, depth: int | None, queries: pa.RecordBatch
) -> Iterator[dict]:
    starts = cells.value.starts
    for row, unit_vector in enumerate(_to_unit_vectors(queries["embedding"])):
        if depth is None:
            shard_ids = np.arange(-(-starts[-1] // shard_rows))
            cell_lists = pa.nulls(len(shard_ids), pa.list_(pa.int32()))
        else:
            probed_cells = np.sort(
                np.fromiter(islice(cells.value.walk(unit_vector), depth), np.int32)
            )
            first_shards = starts[probed_cells] // shard_rows
            shard_counts = (
                (starts[probed_cells + 1] - 1) // shard_rows - first_shards + 1
            )
            shard_ids = concat_ranges(first_shards, shard_counts)
            group_starts = np.flatnonzero(mark_group_starts(shard_ids))
            shard_ids, cell_lists = shard_ids[group_starts], to_list_array(
                np.repeat(probed_cells, shard_counts),
                np.append(group_starts, len(shard_ids)),
            )
        query = queries.take(np.full(len(shard_ids), row))
        yield {
            **dict(zip(query.column_names, query.columns)),
            "shard": shard_ids,
            "cells": cell_lists,
        }


def _measure_probe_depths(cells: Broadcast, trials: pa.RecordBatch) -> Iterator[dict]:
    for unit_vector, target_cells in zip(
        _to_unit_vectors(trials["embedding"]), trials["cells"].to_pylist()
    ):
        distinct_cells = set(target_cells)
        cell_depths = (
            (cell, depth)
            for depth, cell in enumerate(cells.value.walk(unit_vector), 1)
            if cell in distinct_cells
        )
        yield {
            "depth": list(
                map(dict(islice(cell_depths, len(distinct_cells))).get, target_cells)
            )
        }


def _rerank(k: int, probes: pa.Table, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("cell")
    vec_ids = shard["vec_id"].to_numpy()
    cell_ids = shard["cell"].to_numpy()
    entries, queries = (
        _to_scaled_matrix(table["embedding"].combine_chunks())
        for table in (shard, probes)
    )
    norms, query_indices, entry_indices, scores = (
        np.linalg.norm(entries, axis=1),
        [],
        [],
        [],
    )
    for query_index, (query, query_id, probed_cells) in enumerate(
        zip(queries, probes["vec_id"].to_numpy(), probes["cells"])
    ):
        rows = np.arange(len(vec_ids))
        if probed_cells.is_valid:
            starts, stops = (
                np.searchsorted(cell_ids, probed_cells.values.to_numpy(), side)
                for side in ("left", "right")
            )
            rows = concat_ranges(starts, stops - starts)
        rows = rows[vec_ids[rows] != query_id]
        # Unlike a matrix product, einsum rounds every row the same way, so identical vectors tie exactly.
        cosines = np.einsum("ij,j->i", entries.take(rows, axis=0), query) / (
            norms[rows] * np.linalg.norm(query)
        )
        top_k = np.flatnonzero(
            cosines >= (np.partition(cosines, -k)[-k] if len(rows) > k else -np.inf)
        )
        top_k = top_k[np.lexsort((vec_ids[rows[top_k]], -cosines[top_k]))[:k]]
        query_indices += [query_index] * len(top_k)
        entry_indices += rows[top_k].tolist()
        scores += cosines[top_k].tolist()
    query_indices, entry_indices = (
        pa.array(rows, pa.int64()) for rows in (query_indices, entry_indices)
    )
    return pa.table(
        {
            "query_no": probes["query_no"].take(query_indices),
            "query_id": probes["vec_id"].take(query_indices),
            "vec_id": shard["vec_id"].take(entry_indices),
            "cell": shard["cell"].take(entry_indices),
            "score": pa.array(scores, pa.float64()),
        }
    )
