"""Streaming deduplication for arbitrarily late rows, with a per-batch cost that does not grow with stream history.

``dropDuplicates`` must either keep every id indefinitely or drop rows behind a watermark, and it sends all duplicates
of a row to one task. Here Spark's keyed state counts the occurrences of each recent row, so a state lookup resolves
nearly all rows. Every distinct row is also appended to a persistent store partitioned by event time. The store is read
only for rows so late that their state has been evicted, and then only around their event time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.clock import DAY, HOUR, floor_timestamp
from swipewatch.operators.grouping import aggregate, with_sql_columns
from swipewatch.session import cached
from swipewatch.sources.stored import StoredTable

OCCURRENCE_COUNT = "sightings"
# Marker column for a batch that is already deduplicated and contains only new rows.
ALL_NEW = "all_new"
# Watermark delay: how far behind the latest event time rows stay in state. Affects cost only, never results.
DEDUP_WINDOW_SECONDS = DAY

# A batch with more distinct hours than this skips partition pruning and is compared with the whole store.
_MAX_LISTED_HOURS = 1000
# Coalesce state partitions up to about 1 MB, like shuffle partitions, to avoid writing many small files.
_MIN_ROWS_PER_TASK = 10_000


def _epoch_hour_expr(moment: str) -> str:
    return f"unix_seconds({floor_timestamp(moment, HOUR)}) div {HOUR}"


def distinct_rows(first_batch: DataFrame) -> DataFrame:
    """Deduplicate the first ``with_sightings`` batch and mark it ``ALL_NEW``. With no history, it needs no counts."""
    return (
        first_batch.filter(f"{OCCURRENCE_COUNT} IS NULL")
        .drop(OCCURRENCE_COUNT)
        .distinct()
        .withColumn(ALL_NEW, F.lit(True))
    )


def try_get_distinct_rows(
    first_batch: DataFrame, columns: Sequence[str]
) -> DataFrame | None:
    """Return rows with an ``OCCURRENCE_COUNT`` as ``ALL_NEW`` if they are the first batch's distinct rows, else None.

    The counts must sum to the number of raw rows, which shows that the watermark dropped none. The hash checksums of
    ``columns`` must also match, which detects different rows counted as duplicates. The check shuffles only the sums.
    """
    weight = F.coalesce(OCCURRENCE_COUNT, F.lit(-1))
    checksum = F.try_sum(F.try_multiply(weight, F.hash(*columns)))
    distinct_count, *differences = first_batch.agg(
        F.count(OCCURRENCE_COUNT), F.sum(weight), checksum
    ).first()
    if differences != [0, 0]:
        return None
    distinct_df = first_batch.filter(f"{OCCURRENCE_COUNT} IS NOT NULL").drop(
        OCCURRENCE_COUNT
    )
    return distinct_df.coalesce(
        math.ceil(distinct_count / _MIN_ROWS_PER_TASK)
    ).withColumn(ALL_NEW, F.lit(True))


class DeduplicationStore:
    """Persistent store of the distinct rows seen in a stream. Rows with the same ``key`` are duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        moment: str,
        watermark_seconds: int = DEDUP_WINDOW_SECONDS,
    ):
        self.table = StoredTable(spark, path, partition_by=["day_no"])
        self.key = key
        self.moment = moment
        self.memory = watermark_seconds

    def with_sightings(self, stream_df: DataFrame) -> DataFrame:
        """Union the raw stream with a running ``OCCURRENCE_COUNT`` for each distinct row within the watermark."""
        watermarked_df = stream_df.withWatermark(self.moment, f"{self.memory} seconds")
        return stream_df.unionByName(
            aggregate(
                watermarked_df, stream_df.columns, f"count(*) AS {OCCURRENCE_COUNT}"
            ),
            True,
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a micro-batch, then store and return the rows not seen in any earlier batch.

        Rows without an occurrence count are looked up in the store. A batch marked ``ALL_NEW`` is written as is and
        not read back.
        """
        if ALL_NEW in batch_df.columns:
            self._record(new_df := batch_df.drop(ALL_NEW), batch_id)
            return new_df
        columns = batch_df.drop(OCCURRENCE_COUNT).columns
        if not self.table.exists(batch_id):
            return self._record(batch_df.select(*columns).distinct(), batch_id)
        count_expr = (
            OCCURRENCE_COUNT if OCCURRENCE_COUNT in batch_df.columns else "bigint(NULL)"
        )
        with cached(
            aggregate(
                batch_df,
                columns,
                f"max({count_expr}) = count_if({count_expr} IS NULL) AS is_new",
            )
        ) as flagged_df:
            new_df, unresolved_df = (
                flagged_df.filter(condition).select(*columns)
                for condition in ("is_new", "is_new IS NULL")
            )
            if (
                history_df := self.near(unresolved_df, self.moment, batch_id)
            ) is not None:
                # Semi-join first so Spark can broadcast the small side. A direct anti-join would shuffle the store.
                unresolved_df = unresolved_df.join(
                    history_df.join(unresolved_df, self.key, "left_semi"),
                    self.key,
                    "left_anti",
                )
            return self._record(new_df.unionByName(unresolved_df), batch_id)

    def near(
        self,
        df: DataFrame,
        moment: str,
        batch_id: int,
        hours_before: int = 0,
        hours_after: int = 0,
    ) -> DataFrame | None:
        """Read the rows stored before ``batch_id`` for the event-time hours in ``df`` and the surrounding hours.

        Return None, without listing the store's files, if there are no earlier batches or ``df`` is empty.
        """
        if not self.table.exists(batch_id):
            return None
        if not (
            event_hours := df.selectExpr(_epoch_hour_expr(moment))
            .distinct()
            .take(_MAX_LISTED_HOURS + 1)
        ):
            return None
        if len(event_hours) > _MAX_LISTED_HOURS:
            return self.table.read(batch_id).drop("day_no", "hour_no")
        hours = {
            nearby_hour
            for (hour,) in event_hours
            for nearby_hour in range(hour - hours_before, hour + hours_after + 1)
        }
        pruned_df = self.table.read_partitions({hour // 24 for hour in hours}, batch_id)
        return pruned_df.filter(F.col("hour_no").isin(hours)).drop("day_no", "hour_no")

    def _record(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        dated_df = with_sql_columns(
            with_sql_columns(new_df, hour_no=_epoch_hour_expr(self.moment)),
            day_no="floor(hour_no / 24)",
        )
        return self.table.append(
            dated_df.sortWithinPartitions("day_no", "hour_no"), batch_id
        ).select(*new_df.columns)
