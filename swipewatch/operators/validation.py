"""Schema and data quality validation for transaction tables.

A *scorable* row has 30 finite features and a non-negative amount. A *clean* row also has a label of 0 or 1.
Fractional labels are truncated toward zero before validation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from swipewatch.functions import faults
from swipewatch.functions.sql import INFINITY, all_finite, array, let, text
from swipewatch.schema import (
    NAME_TO_COLUMN,
    FEATURES,
    LABEL,
    LABEL_NAME,
    TXN_ID,
    get_required_fields,
)

IS_SCORABLE = f"{all_finite(FEATURES)} AND amount >= 0"
IS_CLEAN = f"{IS_SCORABLE} AND {LABEL} > -1 AND {LABEL} < 2"

# Data quality rules in priority order. Each maps an error message to a violation predicate on a field's `name` and `value`.
_RULES = {
    faults.MISSING_VALUES: "isnull(value) OR isnan(value)",
    faults.NON_FINITE_VALUES: f"abs(value) = {INFINITY}",
    faults.NEGATIVE_AMOUNT: "name = 'Amount' AND value < 0",
    faults.UNKNOWN_LABEL: f"name = '{LABEL_NAME}' AND NOT isnan(value) AND (value <= -1 OR value >= 2)",
}


class InvalidDataset(ValueError):
    """Raised when a dataset fails validation. The message identifies the first violated rule."""


def _require_columns(transactions: DataFrame, names: Sequence[str]) -> None:
    missing_columns = [
        name for name in names if NAME_TO_COLUMN[name] not in transactions.columns
    ]
    if missing_columns:
        raise InvalidDataset(f"{faults.MISSING_COLUMNS}{missing_columns}")


def _find_non_numeric_columns(
    transactions: DataFrame, names: Sequence[str]
) -> list[str]:
    schema = transactions.schema
    return [
        name
        for name in names
        if not isinstance(
            schema[NAME_TO_COLUMN[name]].dataType, (NumericType, BooleanType)
        )
    ]


def cast_features(transactions: DataFrame, labelled: bool = True) -> DataFrame:
    """Cast features to double. Raises an error listing any missing or non-numeric columns, without scanning the data."""
    names = get_required_fields(labelled)
    _require_columns(transactions, names)
    if non_numeric := _find_non_numeric_columns(transactions, names):
        raise InvalidDataset(f"{faults.NON_NUMERIC_COLUMNS}{non_numeric}")
    dtypes = dict(transactions.dtypes)
    casts = {
        column: F.col(column).cast("double")
        for column in FEATURES
        if dtypes[column] != "double"
    }
    if labelled and dtypes[LABEL] == "boolean":
        casts[LABEL] = F.col(LABEL).cast("int")
    return transactions.withColumns(casts) if casts else transactions


def filter_scorable_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows that are valid for scoring, regardless of label."""
    return transactions.filter(IS_SCORABLE)


def filter_clean_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows that are valid for training, selecting only the ID, features and integer label."""
    return select_training_columns(transactions.filter(IS_CLEAN))


def select_training_columns(clean_transactions: DataFrame) -> DataFrame:
    """Select the ID, features and integer label from rows already known to be clean."""
    return clean_transactions.selectExpr(TXN_ID, *FEATURES, f"int({LABEL}) AS {LABEL}")


def _rule_violations_sql(labelled: bool) -> str:
    """Return SQL listing the fields that violate each rule. Valid rows short-circuit to null."""
    names = get_required_fields(labelled)
    fields_sql = f"{array(map(text, names))}, {array(f'double({NAME_TO_COLUMN[name]})' for name in names)}"
    checks_sql = f"zip_with({fields_sql}, (name, value) -> struct(name, {array(_RULES.values())} AS breaks))"
    violations_sql = array(
        f"filter(fields, field -> field.breaks[{rule_index}]).name"
        for rule_index in range(len(_RULES))
    )
    return f"if({IS_CLEAN if labelled else IS_SCORABLE}, NULL, {let(fields=checks_sql, result=violations_sql)})"


def with_first_violation(transactions: DataFrame, labelled: bool = True) -> DataFrame:
    """Add ``reason`` and ``bad_column``: each row's first violated rule and the first field that violates it."""
    rules_sql = f"zip_with({array(map(text, _RULES))}, {_rule_violations_sql(labelled)}, (message, names) -> struct(message, names))"
    return (
        cast_features(transactions, labelled)
        .selectExpr(
            "*", f"get(filter({rules_sql}, rule -> size(rule.names) > 0), 0) AS _fault"
        )
        .selectExpr(
            "*", "_fault.message AS reason", "get(_fault.names, 0) AS bad_column"
        )
        .drop("_fault")
    )


def build_validation_report(
    transactions: DataFrame, labelled: bool = True
) -> DataFrame:
    """Check every rule independently in a single pass. ``is_verdict`` marks the first failing rule."""
    results_sql = array(
        f"""struct({rule_index + 1} AS step_no, {text(message)} AS message,
                   count_if(size(offenders[{rule_index}]) > 0) AS failing_rows,
                   coalesce(sum(size(offenders[{rule_index}])), 0) AS failing_cells,
                   min(if(size(offenders[{rule_index}]) > 0, {TXN_ID}, NULL)) AS first_txn_id)"""
        for rule_index, message in enumerate(_RULES)
    )
    row_id = TXN_ID if TXN_ID in transactions.columns else f"bigint(NULL) AS {TXN_ID}"
    return (
        cast_features(transactions, labelled)
        .filter(f"({IS_CLEAN if labelled else IS_SCORABLE}) IS NOT TRUE")
        .selectExpr(row_id, f"{_rule_violations_sql(labelled)} AS offenders")
        .selectExpr(f"{results_sql} AS results")
        .selectExpr(
            "inline(results)",
            "array_min(filter(results, result -> result.failing_rows > 0).step_no) AS first",
        )
        .withColumn("is_verdict", F.expr("step_no <=> first"))
        .drop("first")
    )


def require_valid(transactions: DataFrame, labelled: bool = True) -> None:
    """Raise ``InvalidDataset`` for the first rule violated by any row."""
    names = get_required_fields(labelled)
    _require_columns(transactions, names)
    if non_numeric := _find_non_numeric_columns(transactions, names):
        # Missing values take precedence over type errors, so check for them without assuming numeric types.
        null_checks = [f"isnull({NAME_TO_COLUMN[name]})" for name in names]
        nan_checks = [
            f"isnan(double({NAME_TO_COLUMN[name]}))"
            for name in names
            if name not in non_numeric
        ]
        if not transactions.filter(" OR ".join(null_checks + nan_checks)).isEmpty():
            raise InvalidDataset(faults.MISSING_VALUES)
    if (
        first_violation := build_validation_report(transactions, labelled)
        .filter("is_verdict")
        .first()
    ):
        raise InvalidDataset(first_violation.message)
