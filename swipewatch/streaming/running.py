"""Helpers for starting streaming queries and awaiting their termination.

Every streaming job takes ``until_idle``. If true, the job processes the available data and returns, which suits
scheduled runs. Otherwise it runs until it fails or is stopped, triggering a micro-batch every ``interval``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.session import cached, setting

BatchHandler = Callable[[DataFrame, int], None]

_POLL_SECONDS = 0.02
# Default trigger interval. It limits file growth, since jobs that maintain tables add files with every batch.
BATCH_INTERVAL = "15 seconds"

_ADAPTIVE = "spark.sql.adaptive.enabled"
_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def run(
    writers: Mapping[str, DataStreamWriter], checkpoint: str, until_idle: bool
) -> None:
    """Run the named stream writers as one job, each with its own checkpoint.

    If a query fails or terminates unexpectedly, stop all queries and raise any failure.
    """
    with ExitStack() as cleanup:
        queries = []
        for name, writer in writers.items():
            writer = writer.option("checkpointLocation", f"{checkpoint}/{name}")
            queries.append(
                (writer.trigger(availableNow=True) if until_idle else writer).start()
            )
            cleanup.callback(queries[-1].stop)
        while True:
            terminated = [query for query in queries if not query.isActive]
            for query in terminated:
                query.awaitTermination()
            if len(terminated) >= (len(queries) if until_idle else 1):
                return
            time.sleep(_POLL_SECONDS)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    until_idle: bool,
    interval: str,
    mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` on every micro-batch. The last batch may be replayed after a failure."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .trigger(processingTime=interval)
    )
    run({"batches": writer}, checkpoint, until_idle)


def for_each_update(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    until_idle: bool,
    interval: str,
    reduce_first: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run ``for_each_batch`` in update mode on a stream with aggregations, so each batch holds the changed rows.

    The first batch holds the whole backlog. If given, ``reduce_first`` is applied to it before caching and processing.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if reduce_first and not batch_id:
            batch_df = reduce_first(batch_df)
        # State is committed only when the whole batch is materialized, even if a replay has nothing left to write.
        with ExitStack() as cleanup:
            # Without AQE, Spark caches each shuffle partition separately, however small, and each becomes a file.
            with setting(spark, _ADAPTIVE, "true"), setting(
                spark, _ADAPTIVE_CACHE, "true"
            ):
                cleanup.enter_context(cached(batch_df))
            # Spark emits empty batches to advance the watermark, and disables AQE for stateful streams.
            if batch_df.count() or not batch_id:
                with setting(spark, _ADAPTIVE, "true"):
                    handler(batch_df, batch_id)

    for_each_batch(
        stream_df, process_cached_batch, checkpoint, until_idle, interval, mode="update"
    )
