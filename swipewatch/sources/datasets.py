"""Transaction dataset readers for CSV files with the header ``Time, V1..V28, Amount, Class`` and Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions.csv_text import parse_numeric_field
from swipewatch.functions.sql import NAN, array, lookup_by_key, let, text
from swipewatch.operators.grouping import aggregate
from swipewatch.operators.ordered import (
    assign_blocks_by_range,
    with_preceding_aggregates,
)
from swipewatch.schema import NAME_TO_COLUMN, COLUMN_TO_NAME, TXN_ID
from swipewatch.session import materialize, materialize_as_table
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.stored import CommitLog

# Maps other tools' lowercased spellings of missing and infinite values to the canonical form required in deliveries.
_SPECIAL_VALUE_ALIASES = {
    **dict.fromkeys(("na", "n/a", "#n/a", "<na>", "nan", "null", "none"), "NaN"),
    **dict.fromkeys(("inf", "+inf", "infinity", "+infinity"), "inf"),
    **dict.fromkeys(("-inf", "-infinity"), "-inf"),
}
# A task reads each file split sequentially, so row positions are consecutive within a split.
_FILE_PATH_EXPR = "_metadata.file_path AS _file"
_ROW_POSITION_EXPRS = [
    _FILE_PATH_EXPR,
    "_metadata.file_block_start AS _split",
    "monotonically_increasing_id() AS _place",
]
# Files up to this size are hashed in memory. Larger files are streamed.
_WHOLE_FILE_BYTES = 64 << 20


def with_header_names(transactions: DataFrame) -> DataFrame:
    """Rename table columns to their CSV header names."""
    return transactions.toDF(
        *(COLUMN_TO_NAME.get(column, column) for column in transactions.columns)
    )


def with_column_names(transactions: DataFrame) -> DataFrame:
    """Rename CSV headers to table columns."""
    return transactions.toDF(
        *(NAME_TO_COLUMN.get(name, name) for name in transactions.columns)
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, a directory, or the output of an export or ingestion job, without validating it.

    If ``txn_id`` is missing, it is assigned in file order, or by ``file_id`` and ``line_no`` for ingested lines.
    """
    hadoop_fs = HadoopFileSystem(spark)
    paths = _resolve_data_paths(spark, hadoop_fs, str(path))
    if ".csv" in hadoop_fs.any_name(paths[0]).lower():
        # With enforceSchema off, a file with a mismatched header fails instead of being misread.
        return _cast_csv_columns(
            spark.read.csv(paths, header=True, enforceSchema=False, escape='"')
        )
    raw_df = spark.read.parquet(*paths)
    if TXN_ID in raw_df.columns:
        return with_column_names(raw_df)
    if {"file_id", "line_no"} <= set(raw_df.columns):
        return assign_txn_ids(
            raw_df,
            aggregate(raw_df, ["file_id"], "max(line_no) AS n_rows"),
            ["file_id"],
        )
    indexed_df = with_column_names(
        raw_df.selectExpr(
            "*", _FILE_PATH_EXPR, "0L AS _split", "_metadata.row_index AS _place"
        )
    )
    return _assign_row_numbers(indexed_df, _summarize_splits(indexed_df))


def assign_txn_ids(
    lines: DataFrame, files: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a sequential ``txn_id`` to ingested lines, with ``files`` (``file_id``, ``n_rows``) sorted by ``order_by``."""
    offsets_df = with_preceding_aggregates(
        assign_blocks_by_range(files, [], order_by),
        [],
        order_by,
        sums={"_before": "n_rows"},
    )
    joined_df = lines.join(
        materialize_as_table(offsets_df.select("file_id", "_before"), "offsets"),
        "file_id",
    )
    return joined_df.selectExpr(*lines.columns, f"_before + line_no AS {TXN_ID}")


def compute_source_digests(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_path``, ``n_bytes`` and SHA-256 ``fingerprint`` of each file that ``read_dataset`` reads.

    Large files are streamed through Arrow. Their fingerprint is null if Arrow does not support the file system.
    """

    @F.udf("string", useArrow=True)
    def hash_large_file(uri: str) -> str | None:
        try:
            filesystem, file_path = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://")
            )
        except (pa.ArrowException, OSError):
            return None
        with filesystem.open_input_file(file_path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    files_df = spark.read.load(
        _resolve_data_paths(spark, HadoopFileSystem(spark), str(path)), "binaryFile"
    )
    is_small = F.col("length") <= _WHOLE_FILE_BYTES
    small_files_df = files_df.filter(is_small).select(
        "path", "length", F.sha2("content", 256)
    )
    large_files_df = files_df.filter(~is_small).select(
        "path", "length", hash_large_file("_metadata.file_path")
    )
    return small_files_df.union(large_files_df).toDF(
        "file_path", "n_bytes", "fingerprint"
    )


def _summarize_splits(indexed_df: DataFrame, *extra_aggs: str) -> pa.Table:
    """Collect per-split statistics in file order. The result has as many entries as Spark's plan already holds."""
    stats_df = aggregate(
        indexed_df,
        ["_file", "_split"],
        "count(*) AS n_rows",
        "min(_place) AS first_place",
        *extra_aggs,
    )
    return stats_df.toArrow().sort_by([("_file", "ascending"), ("_split", "ascending")])


def _assign_row_numbers(indexed_df: DataFrame, splits: pa.Table) -> DataFrame:
    """Assign global row numbers by joining per-split offsets, which Spark broadcasts if they are small enough."""
    row_counts = splits["n_rows"].to_numpy()
    offsets = pa.array(
        np.cumsum(row_counts) - row_counts + 1 - splits["first_place"].to_numpy(),
        pa.int64(),
    )
    offsets_df = indexed_df.sparkSession.createDataFrame(
        splits.select(["_file", "_split"]).append_column("_offset", offsets)
    )
    numbered_df = indexed_df.join(offsets_df, ["_file", "_split"]).withColumn(
        TXN_ID, F.col("_place") + F.col("_offset")
    )
    return numbered_df.drop(*offsets_df.columns, "_place")


def _resolve_data_paths(
    spark: SparkSession, files: HadoopFileSystem, path: str
) -> list[str]:
    """Return ``path``, or the live commit directories of a stored table, excluding quarantined data."""
    directories = [commit.folder for commit in CommitLog(spark, path).live()] or [path]
    directories = [
        f"{d}/outcome=accepted" if files.any_name(d).startswith("outcome=") else d
        for d in directories
    ]
    if not (paths := list(filter(files.any_name, directories))):
        raise FileNotFoundError(f"No transactions at {path}")
    return paths


def _parse_number_sql(cell: str) -> str:
    """Build SQL that parses ``cell`` as a number, giving NaN if it is missing and null if it is non-numeric."""
    canonical_expr = lookup_by_key(
        f"lower(trim({cell}))",
        {alias: text(canonical) for alias, canonical in _SPECIAL_VALUE_ALIASES.items()},
    )
    fallback_expr = let(
        plain=f"coalesce({canonical_expr}, trim({cell}))",
        result=parse_numeric_field("plain"),
    )
    return f"coalesce({parse_numeric_field(cell)}, {fallback_expr})"


def _cast_csv_columns(raw_df: DataFrame) -> DataFrame:
    """Cast known columns to double once. Columns with non-numeric values stay strings so validation can report them."""
    headers = [name for name in NAME_TO_COLUMN if name in raw_df.columns]
    id_exprs = [f"bigint({TXN_ID}) AS {TXN_ID}"] if TXN_ID in raw_df.columns else []
    cells = f"CAST({array(headers)} AS array<string>)"
    # A plain cast handles almost every row, but rejects some missing values and accepts Java's 1.5d and 0x1p3.
    parse_expr = let(
        plain=f"CAST({array(f'try_cast({name} AS double)' for name in headers)} AS array<double>)",
        result=f"""if(array_contains(plain, {NAN}) <=> false AND NOT concat_ws('', {cells}) RLIKE '[dDfFxX]',
            struct(plain AS numbers, CAST(NULL AS array<string>) AS odd_cells),
            struct(transform({cells}, cell -> {_parse_number_sql("cell")}) AS numbers, {cells} AS odd_cells))""",
    )
    parsed_df = materialize(
        raw_df.selectExpr(
            *id_exprs, *_ROW_POSITION_EXPRS, f"inline(array({parse_expr}))"
        )
    )
    non_numeric_mask_expr = """if(odd_cells IS NULL, 0L,
        aggregate(reverse(numbers), 0L, (bits, number) -> 2 * bits + bigint(number IS NULL)))"""
    splits = _summarize_splits(parsed_df, f"bit_or({non_numeric_mask_expr}) AS wordy")
    non_numeric_mask = int(np.bitwise_or.reduce(splits["wordy"].to_numpy()))

    def build_column_expr(index: int) -> str:
        number_expr = f"numbers[{index}]"
        string_expr = f"if(isnan({number_expr}), NULL, coalesce(odd_cells[{index}], string({number_expr})))"
        return f"{string_expr if non_numeric_mask >> index & 1 else number_expr} AS {NAME_TO_COLUMN[headers[index]]}"

    return (
        parsed_df if id_exprs else _assign_row_numbers(parsed_df, splits)
    ).selectExpr(TXN_ID, *map(build_column_expr, range(len(headers))))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one delivery row. A rewritten file gets a new ``file_id``.

    Intended for many files that each fit in memory. Use ``read_dataset`` to read larger files in splits.
    """
    return spark.read.load(str(path), "binaryFile", recursiveFileLookup=True).select(
        F.xxhash64("path", "modificationTime", "length").alias("file_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("delivered_at"),
        F.col("content").cast("string").alias("csv_text"),
    )
