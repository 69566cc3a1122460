"""Wrappers for ``groupBy`` and ``withColumns`` that accept SQL expressions, like ``selectExpr``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(frame: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, all given as SQL expressions."""
    return frame.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_sql_columns(frame: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in columns.items()})
