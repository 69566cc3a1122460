"""Helpers for building Spark SQL literals and expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

INFINITY = "double('Infinity')"
NAN = "double('NaN')"


def double(value: float | None) -> str:
    """Build a full-precision double literal. Spark would parse a plain ``0.05`` as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def lookup_by_key(key: str, mapping: Mapping[str, object]) -> str:
    """Build a CASE expression that looks up the string ``key`` in ``mapping``, returning null if there is no match."""
    return f"CASE {key} {' '.join(f'WHEN {text(name)} THEN {expr}' for name, expr in mapping.items())} END"


def let(*, result: str, **bindings: str) -> str:
    """Evaluate ``result`` with local bindings. Each binding is computed once and may reference earlier ones.

    SQL has no let expression, so it is emulated with ``aggregate`` over an empty array, which passes the initial value
    straight to the finish function.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (kept, nothing) -> kept, {name} -> {result})"
        )
    return result


def is_finite(value: str) -> str:
    """Return true if finite, false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return f"abs({value}) < {INFINITY}"


def all_finite(values: Iterable[str]) -> str:
    """Check that all values are finite by multiplying them by zero, which yields NaN if any is infinite or NaN.

    A single comparison instead of one per value keeps the generated code for 30 features small enough to compile well.
    """
    return f"0D * {' * '.join(values)} = 0D"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates ignore them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def format_name_list(names: str) -> str:
    """Format an array of names for an error message, e.g. ``['Time', 'V7']``."""
    prefix, separator, suffix = map(text, ("['", "', '", "']"))
    return f"concat({prefix}, array_join({names}, {separator}), {suffix})"
