"""Parsing and validation of delivered CSV datasets, with one whole file per ``(file_id, csv_text)`` row.

A file passes or fails as a whole and already occupies a single row, so it is parsed and validated in one pass, without
a shuffle and independently of other files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from swipewatch.functions import csv_text, faults
from swipewatch.functions.sql import INFINITY, array, let, format_name_list, text
from swipewatch.schema import FEATURES, LABEL, get_required_fields

_AMOUNT_INDEX = FEATURES.index("amount")
_LABEL_INDEX = len(FEATURES)
_BYTE_ORDER_MARK = "\ufeff"


def _first_validation_error(field_names: str, labelled: bool) -> str:
    """Build SQL for a file's first validation error. In ``records``, NaN means missing and null means non-numeric."""
    missing = format_name_list(
        f"filter({field_names}, (name, index) -> places[index] = 0)"
    )
    non_numeric = format_name_list(
        f"filter({field_names}, (name, index) -> exists(records, record -> record[index] IS NULL))"
    )
    unknown_label = (
        f"record[{_LABEL_INDEX}] <= -1 OR record[{_LABEL_INDEX}] >= 2"
        if labelled
        else "false"
    )
    return f"""CASE
        WHEN array_min(places) = 0 THEN concat({text(faults.MISSING_COLUMNS)}, {missing})
        WHEN exists(records, record -> isnan(array_max(record))) THEN {text(faults.MISSING_VALUES)}
        WHEN exists(records, record -> exists(record, number -> number IS NULL))
            THEN concat({text(faults.NON_NUMERIC_COLUMNS)}, {non_numeric})
        WHEN exists(records, record -> array_max(record) = {INFINITY} OR array_min(record) = -{INFINITY})
            THEN {text(faults.NON_FINITE_VALUES)}
        WHEN exists(records, record -> record[{_AMOUNT_INDEX}] < 0) THEN {text(faults.NEGATIVE_AMOUNT)}
        WHEN exists(records, record -> {unknown_label}) THEN {text(faults.UNKNOWN_LABEL)}
    END"""


def _parse_and_validate(deliveries: DataFrame, labelled: bool) -> DataFrame:
    """Add ``error`` and, for valid files, ``records``: the numeric values of the required fields in each data line."""
    field_names = array(map(text, get_required_fields(labelled)))
    value_sql = let(
        cell="get(cells, place - 1)", result=csv_text.parse_numeric_field("cell")
    )
    record_sql = let(
        cells=csv_text.split_fields("line"),
        result=f"transform(places, place -> {value_sql})",
    )
    validation_sql = let(
        lines=csv_text.split_lines("csv_text"),
        first_line=f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM coalesce(get(lines, 0), ''))",
        header=csv_text.split_fields("first_line"),
        places=f"transform({field_names}, name -> int(array_position(header, name)))",
        records=f"if(array_min(places) = 0, NULL, transform(slice(lines, 2, size(lines)), line -> {record_sql}))",
        error=_first_validation_error(field_names, labelled),
        result="struct(error AS error, if(error IS NULL, records, NULL) AS records)",
    )
    return deliveries.selectExpr("*", f"inline(array({validation_sql}))")


def validate_deliveries(deliveries: DataFrame, labelled: bool = True) -> DataFrame:
    """Return each file's first error, or its row and fraud counts. Unlabelled files have a null fraud count."""
    fraud_count = (
        f"array_size(filter(records, record -> record[{_LABEL_INDEX}] >= 1))"
        if labelled
        else "NULL"
    )
    return _parse_and_validate(deliveries, labelled).selectExpr(
        "file_id",
        "error IS NULL AS passed",
        "error",
        "bigint(array_size(records)) AS n_rows",
        f"bigint({fraud_count}) AS fraud_rows",
    )


def parse_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Return a typed row per data line of each valid file, numbered by ``line_no``.

    A file with an ``error`` or only a header produces a single row with a null ``line_no``.
    On error rows, ``rejected`` holds the original delivery.
    """
    rejected = (
        f"if(error IS NULL, NULL, struct({', '.join(deliveries.columns)})) AS rejected"
    )
    return (
        _parse_and_validate(deliveries, labelled=True)
        .selectExpr(
            "file_id", "error", rejected, "posexplode_outer(records) AS (place, record)"
        )
        .selectExpr(
            "file_id",
            "place + 1L AS line_no",
            *(f"record[{index}] AS {column}" for index, column in enumerate(FEATURES)),
            f"int(record[{_LABEL_INDEX}]) AS {LABEL}",
            "error",
            "rejected",
        )
    )
