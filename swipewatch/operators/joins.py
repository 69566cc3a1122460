"""Skew-resistant joins between a fact table and a lookup table with one row per join key."""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JoinType = Literal["inner", "left"]

BROADCAST_THRESHOLD_BYTES = 32 << 20
ROWS_PER_SALT = 1_000_000

# Salt at most the N most frequent keys. Any other key accounts for less than 1/N of the fact rows.
_MAX_SALTED_KEYS = 1000
_FIELD_BYTES = 16
_SALT_COLUMN = "_salt"


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_id: str,
    how: JoinType,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Broadcast join ``lookup_df`` if its estimated size is at most ``broadcast_bytes``, else use ``salted_join``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _FIELD_BYTES * len(
        lookup_df.columns
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(fact_df, lookup_df, join_key, row_id, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_id: str,
    how: JoinType,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join with hot keys salted. Equivalent to a plain join, but needs an extra pass over ``fact_df`` to count keys.

    Each hot key's rows are hashed by ``row_id`` into salt buckets of about ``rows_per_salt`` rows, and its row in
    ``lookup_df`` is replicated for each bucket. Null keys never match, but are salted too.
    """
    key_counts_df = (
        fact_df.groupBy(join_key).count().filter(F.col("count") > rows_per_salt)
    )
    hot_keys = key_counts_df.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    if not (
        salt_counts := {
            key: math.ceil(count / rows_per_salt) for key, count in hot_keys
        }
    ):
        return fact_df.join(lookup_df, join_key, how)
    null_salt_count = salt_counts.pop(None, 1)
    key_salt_count = (
        F.map_from_arrays(F.lit(list(salt_counts)), F.lit(list(salt_counts.values())))[
            F.col(join_key)
        ]
        if salt_counts
        else F.lit(1)
    )
    salt_count = F.when(F.isnull(join_key), null_salt_count).otherwise(
        F.coalesce(key_salt_count, F.lit(1))
    )
    salted_df = fact_df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(row_id), salt_count).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [join_key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
