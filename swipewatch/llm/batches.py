"""Helpers for running NumPy code on a DataFrame's Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.arrays import mark_group_starts
from swipewatch.llm.text import batch_texts
from swipewatch.session import ship_package

BatchFunction = Callable[[pa.RecordBatch], Iterable[Mapping]]


def map_text_column(
    df: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    lot_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``columns``. The first column must hold the text."""
    ship_package(df.sparkSession)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in batch_texts(arrays[0], lot_bytes)
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in later filters.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(*columns)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It yields output batches as mappings from column name to values."""
    return map_partitions(
        df,
        lambda batches: (output for batch in batches for output in func(batch)),
        schema,
    )


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Like ``map_batches``, but rows with the same integer ``key`` are contiguous within a single batch.

    Intended for many small groups of bounded size, where per-group call overhead would dominate.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df,
        lambda batches: (
            output
            for batch in _rebatch_by_group(batches, key)
            for output in func(batch)
        ),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields output batches as mappings from column name to values."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := int(
            np.flatnonzero(mark_group_starts(batch[key].to_numpy()))[-1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {field: df[temp_name][field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
