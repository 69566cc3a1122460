"""Expressions for parsing CSV file contents stored in a string column.

``spark.read.csv`` and ``from_csv`` apply a single schema to all input by position. Each delivery has its own header,
so lines and fields are split here and mapped to columns by name later.
"""

from swipewatch.functions.sql import INFINITY, NAN, text

# Quoting starts only at the beginning of a field. Inside quotes, commas and newlines are literal; "" escapes a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def split_lines(content: str) -> str:
    """Split CSV content into non-blank lines, including the header. Null content yields an empty array."""
    lines = f"""if(contains({content}, '"'),
                    regexp_extract_all({content}, {text(_LINE_PATTERN)}, 0),
                    split(replace({content}, '\\r', '\\n'), '\\n'))"""
    return f"filter(coalesce({lines}, array()), piece -> trim(piece) != '')"


def split_fields(line: str) -> str:
    """Split a CSV line into fields and strip their enclosing quotes."""
    unquoted = """if(startswith(cell, '"') AND endswith(cell, '"'), substring(cell, 2, length(cell) - 2), cell)"""
    return f"""if(contains({line}, '"'),
                  transform(regexp_extract_all(concat({line}, ','), {text(f"({_FIELD_PATTERN}),")}, 1), cell -> {unquoted}),
                  split({line}, ','))"""


def parse_numeric_field(field: str) -> str:
    """Parse a field as a double, returning NaN for a missing value and null for a non-numeric one."""
    return f"""CASE
        WHEN {field} RLIKE {text(_DECIMAL_PATTERN)} THEN double({field})
        WHEN {field} IS NULL OR {field} IN ('', 'NA', 'NaN') THEN {NAN}
        WHEN {field} = 'inf' THEN {INFINITY}
        WHEN {field} = '-inf' THEN -{INFINITY}
    END"""
