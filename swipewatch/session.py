"""Helpers for Spark session setup, the shared scratch directory, and DataFrame materialization and parallelism."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Expressions over 30 features can generate methods too large for the JVM to JIT-compile.
    # Above this limit, Spark falls back from whole-stage codegen and splits them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The tree learners shuffle their histograms as serialized objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Without these, generated code is recompiled for each stream and evicted from the cache within a single query.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state holds days of requests, so store it on executor disks instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_ROW_GROUP_BYTES = 128 << 20

_scoped_workspaces: ContextVar[list[str] | None] = ContextVar(
    "scoped_workspaces", default=None
)
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_or_create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("swipewatch").config(
        map={**_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="swipewatch-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    if (workspace_paths := _scoped_workspaces.get()) is not None:
        workspace_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the workspaces created inside a ``with`` block on exit. Write out any results before the block ends."""
    workspace_paths: list[str] = []
    token = _scoped_workspaces.set(workspace_paths)
    try:
        yield
    finally:
        _scoped_workspaces.reset(token)
        fs = HadoopFileSystem(spark)
        for path in workspace_paths:
            jvm_fs, jvm_path = fs.locate(path)
            jvm_fs.delete(jvm_path, True)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize_as_table(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` as a compressed Parquet table in the shared directory and clean up its shuffle files.

    Unlike a checkpoint, the table has size statistics and supports column pruning. Joining two such tables reshuffles
    both sides, which lets adaptive query execution split a skewed join key across many tasks.
    """
    spark = frame.sparkSession
    path = new_workspace_path(spark, prefix)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, once per application, so they can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
    HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` inside a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to use at least half of the cores."""
    half_parallelism = df.sparkSession.sparkContext.defaultParallelism / 2
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        size_bytes < half_parallelism * _ROW_GROUP_BYTES
        and (len(df._jdf.inputFiles()) or df.rdd.getNumPartitions()) < half_parallelism
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave most of them idle. Large inputs are returned unchanged.

    Use before expensive per-row operations whose results do not depend on partitioning.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if underutilizes_cores(df)
        else df
    )


def concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
