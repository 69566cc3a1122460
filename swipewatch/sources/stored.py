"""Output tables with atomic, retry-safe writes that need no table format on the classpath.

Every write goes to a new subdirectory and becomes visible only once its marker is in ``_commits``. Readers therefore
never see partial writes, a replayed micro-batch is skipped because its ID is already committed, and overwrites and
upserts delete no files. Each directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import cache
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipewatch.sources.files import HadoopFileSystem

_DELTA, _FOLDED, _FULL = "delta", "from", "full"
_PAGE_PREFIX = "page-"
# Spark sets this on the thread that runs a micro-batch. The query ID has the same lifetime as the checkpoint.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"

MAX_COMMITS = 24


class Commit(NamedTuple):
    """A completed write that supersedes prior commits from number ``first`` on. ``stream`` is its query ID, if any."""

    number: int
    kind: str
    first: int
    stream: str
    folder: str
    marker: str


class CommitLog:
    """Log of completed writes under ``path``. Markers are grouped in pages of 100 so the latest are cheap to find."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = HadoopFileSystem(spark)
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext

    def _at(self, page_dir: str, name: str) -> Commit:
        number, kind, _, *query_id_parts = name.split("-")
        first_number = {_DELTA: number, _FULL: 0}.get(kind, kind.removeprefix(_FOLDED))
        return Commit(
            int(number),
            kind,
            int(first_number),
            "".join(query_id_parts),
            f"{self.path}/commit={name}",
            f"{page_dir}/{name}",
        )

    def newest_first(
        self, predicate: Callable[[int], bool] = lambda number: True
    ) -> Iterator[Commit]:
        """Iterate over commits, newest first, from the highest number ``predicate`` accepts. Lists pages lazily."""

        def walk(page_dir: str) -> Iterator[Commit]:
            for name in reversed(self.files.names(page_dir)):
                if predicate(int(name.removeprefix(_PAGE_PREFIX).partition("-")[0])):
                    yield from (
                        walk(f"{page_dir}/{name}")
                        if name.startswith(_PAGE_PREFIX)
                        else [self._at(page_dir, name)]
                    )

        return walk(f"{self.path}/_commits")

    def last(self, before: int | None = None) -> Commit | None:
        """Return the latest commit, or the latest before commit number ``before``."""
        return next(
            self.newest_first(lambda number: before is None or number < before), None
        )

    def live(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or the one just before commit ``before``, oldest first."""
        commits: list[Commit] = []

        def is_live(number: int) -> bool:
            return (
                number < commits[-1].first
                if commits
                else before is None or number < before
            )

        for commit in self.newest_first(is_live):
            commits.append(commit)
        return commits[::-1]

    def add(
        self,
        write_fn: Callable[[str], None],
        metadata: str = "",
        kind: str = _FULL,
        number: int | None = None,
    ) -> Commit:
        """Call ``write_fn`` on a new directory and commit it with ``metadata``, unless ``number`` is already committed.

        A streaming query only ever replays its own last batch. Treating any other batch as a replay would silently
        drop its rows, so an earlier number, or any number from a different query, raises an error.
        """
        last_commit = self.last()
        last_number, last_query_id = (
            (last_commit.number, last_commit.stream) if last_commit else (-1, "")
        )
        if number is None:
            number, query_id = last_number + 1, ""
        else:
            query_id = (
                self._context.getLocalProperty(_STREAM_ID_PROPERTY) or last_query_id
            ).replace("-", "")
        if number < last_number or (
            query_id not in ("", last_query_id)
            and (last_query_id or number == last_number)
        ):
            raise ValueError(
                f"Batch {number} does not continue what {self.path} holds. Was the checkpoint lost?"
            )
        if number == last_number:
            for commit in takewhile(
                lambda commit: commit.number == number, self.newest_first()
            ):
                if commit.kind == kind:
                    return commit
        page_path = "/".join(
            f"{_PAGE_PREFIX}{number - number % size:010d}" for size in (10_000, 100)
        )
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:8]}-{query_id}".rstrip("-")
        commit = self._at(f"{self.path}/_commits/{page_path}", name)
        write_fn(commit.folder)
        self.files.write_text(commit.marker, metadata)
        return commit

    def note(self, commit: Commit) -> str:
        """Read the metadata stored in the marker of ``commit``."""
        return self.files.read_text(commit.marker)

    def add_document(self, name: str, content: str, number: int | None = None) -> None:
        """Commit one small text file, replacing the previous contents."""
        self.add(
            lambda directory: self.files.write_text(f"{directory}/{name}", content),
            number=number,
        )

    def document(self, name: str, before: int | None = None) -> str | None:
        """Read the latest file committed by ``add_document``, or return None if there is none."""
        commit = self.last(before)
        return self.files.read_text(f"{commit.folder}/{name}") if commit else None


class StoredTable:
    """A table that supports appends and full overwrites.

    Streaming queries pass their batch ID as ``batch`` to make writes idempotent on replay, and as ``before`` to read
    the snapshot that the batch saw on its first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path)
        self._format = file_format
        self._options = {"header": "true"} if file_format == "csv" else {}
        self._partition_by = list(partition_by)
        self._partitions_in = cache(self._commits.files.names)

    def exists(self, before: int | None = None) -> bool:
        """Return whether the table has any commits."""
        return self._commits.last(before) is not None

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot. No others are needed once a job has succeeded."""
        return [commit.folder for commit in self._commits.live()]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Raises ``FileNotFoundError`` if it has no commits."""
        return self._combine(self._written(before))

    def read_partitions(
        self, values: Collection[object], before: int | None = None
    ) -> DataFrame:
        """Read rows whose first partition column is in ``values``, pruning commits that lack those partitions."""
        column = self._partition_by[0]
        commits = self._written(before)
        partition_names = {f"{column}={value}" for value in values}
        matching_commits = [
            commit
            for commit in commits
            if partition_names.intersection(self._partitions_in(commit.folder))
        ]
        return self._scan(matching_commits or commits[-1:]).filter(
            F.col(column).isin(list(values))
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._write(rows, _DELTA, batch)

    def replace(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write(rows, _FULL, batch)

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose ``key`` is not yet in the table."""
        return (
            rows.join(self.read().select(*key), list(key), "left_anti")
            if self.exists()
            else rows
        )

    def compact(self, max_commits: int = 1) -> None:
        """Compact the latest commits into one if more than ``max_commits`` are live, to keep reads cheap.

        An older commit is included only if it covers no more writes than the newer ones combined, so the bulk of the
        table is rewritten only when the table has doubled.
        """
        commits = self._commits.live()
        if len(commits) <= max_commits:
            return
        start = max_commits - 1
        last_number = commits[-1].number
        while (
            start
            and commits[start].first - commits[start - 1].first
            <= last_number + 1 - commits[start].first
        ):
            start -= 1
        kind = f"{_FOLDED}{commits[start].first}" if start else _FULL
        self._write(
            self._combine(commits[start:]).hint("rebalance", *self._partition_by),
            kind,
            last_number,
        )

    def _written(self, before: int | None) -> list[Commit]:
        if commits := self._commits.live(before):
            return commits
        raise FileNotFoundError(f"Nothing is stored at {self._commits.path}")

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return self._scan(commits)

    def _write(self, rows: DataFrame, kind: str, number: int | None) -> DataFrame:
        def write_rows(directory: str) -> None:
            rows.write.save(
                directory,
                self._format,
                partitionBy=self._partition_by or None,
                **self._options,
            )

        return self._scan(
            [self._commits.add(write_rows, rows.schema.json(), kind, number)]
        )

    def _scan(self, commits: list[Commit], *extra_columns: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._commits.note(commits[-1])))
        columns = schema.fieldNames()
        reader = self._spark.read.options(basePath=self._commits.path, **self._options)
        df = reader.load(
            [commit.folder for commit in commits],
            self._format,
            schema.add("commit", "string"),
        )
        return df.selectExpr(*(f"`{column}`" for column in (*columns, *extra_columns)))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null ``key``. Upserts append deltas; reads keep the latest row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_commits: int = MAX_COMMITS,
    ):
        super().__init__(spark, path)
        self._max_commits = max_commits
        self.key = list(key)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Insert ``rows``, replacing stored rows with the same key. Keys must be unique within ``rows``."""
        written_df = self.append(rows, batch)
        self.compact(self._max_commits)
        return written_df

    def _combine(self, commits: list[Commit]) -> DataFrame:
        base_df = self._scan(commits[:1])
        if len(commits) == 1:
            return base_df
        updates_df = self._scan(commits[1:], "commit")
        # The base is the probe side of the join, so it is not shuffled if the updates are small enough to broadcast.
        return (
            base_df.join(updates_df, self.key, "left_anti")
            .unionByName(self._newest(updates_df))
            .select(*base_df.columns)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = F.struct(
            *(column for column in rows.columns if column not in (*self.key, "commit"))
        )
        return (
            rows.groupBy(*self.key)
            .agg(F.max_by(values, "commit").alias("row"))
            .select(*self.key, "row.*")
        )


class MergedTable(StoredTable):
    """A table of partial aggregates that the associative ``combine_fn`` reduces to one row per key.

    A merge only appends its partial aggregates, without reading the table. They are combined on read or during
    compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine_fn: Callable[[DataFrame], DataFrame],
        max_commits: int = MAX_COMMITS,
    ):
        super().__init__(spark, path)
        self._reduce = combine_fn
        self._max_commits = max_commits

    def merge(self, updates_df: DataFrame, batch: int | None = None) -> None:
        """Merge ``updates_df``, which must have unique keys, into the stored aggregates for those keys."""
        self.append(updates_df, batch)
        self.compact(self._max_commits)

    def _combine(self, commits: list[Commit]) -> DataFrame:
        return (
            self._reduce(self._scan(commits))
            if len(commits) > 1
            else self._scan(commits)
        )
