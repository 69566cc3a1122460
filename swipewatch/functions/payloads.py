"""Parse, validate and serialize JSON transaction payloads inside the JVM.

Nearly all payloads contain 30 finite, unquoted numbers and take the fast path: a single parse directly into doubles.
Only the remaining payloads are reparsed as strings and validated token by token.
"""

from __future__ import annotations

from collections.abc import Sequence

from swipewatch.functions import faults
from swipewatch.functions.sql import NAN, array, is_finite, let, format_name_list, text
from swipewatch.schema import FEATURE_NAMES, FEATURES

_FEATURE_NAMES_SQL = array(map(text, FEATURE_NAMES))

# Numeric strings in a request may have surrounding whitespace, a sign, an exponent and underscores between digits.
_SPACE = r"\p{IsWhite_Space}*+"
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_STRING_PATTERN = rf"\A{_SPACE}([+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?){_SPACE}\z"
_NON_FINITE_STRING_PATTERN = rf"\A{_SPACE}[+-]?(?i:nan|inf|infinity){_SPACE}\z"
# Spark's representation of unquoted NaN and infinities when they are parsed as strings.
_NON_FINITE_LITERALS = ", ".join(map(text, ('"NaN"', '"Infinity"', '"-Infinity"')))


def _parse_single_object(payload: str, object_type: str) -> str:
    """Parse the payload as ``object_type`` into ``struct(object, intact)``; ``intact`` means all types matched.

    The object is null unless the payload is exactly one well-formed JSON object. Spark's parser ignores trailing
    content, so the payload is wrapped in an array followed by a sentinel, which is the second element only if there is
    no trailing content. The sentinel contains the payload's hash, so the payload cannot spoof it.
    """
    # Spark also accepts unquoted INF and +Infinity, which are invalid JSON. Lowercase them so that it rejects them.
    sanitized = f"if(contains({payload}, 'I'), replace(replace({payload}, 'INF', 'inf'), '+I', '+i'), {payload})"
    payload_hash = f"string(xxhash64({payload}))"
    parsed = f"""from_json(concat('{{"items":[', {sanitized}, ',{{"end":"', {payload_hash}, '"}}]}}'),
                           'items array<{object_type}>, corrupt string',
                           map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'corrupt'))"""
    is_single_object = (
        f"size(frame.items) = 2 AND get(frame.items, 1)['end'] = {payload_hash}"
    )
    single_object = f"if({is_single_object}, get(frame.items, 0), NULL)"
    return let(
        frame=parsed,
        result=f"struct({single_object} AS object, frame.corrupt IS NULL AS intact)",
    )


def _fields(data_type: str, prefix: str = "") -> str:
    return f"struct<{', '.join(f'`{prefix}{name}`: {data_type}' for name in FEATURE_NAMES)}, `end`: string>"


def _add_space_after_quotes(payload: str) -> str:
    """Insert a space after each quote. It prefixes every key and string value, and is ignored between tokens.

    Without it, ``true`` and ``"true"`` would be indistinguishable when parsed as strings.
    """
    return f"""replace({payload}, '"', '" ')"""


def _extract_feature_tokens(payload: str) -> str:
    """Extract features as string tokens, with null for null or missing ones. JSON strings get a leading space."""
    tokens = array(f"parsed.object.` {name}`" for name in FEATURE_NAMES)
    return let(
        spaced=_add_space_after_quotes(payload),
        parsed=_parse_single_object("spaced", _fields("string", " ")),
        result=tokens,
    )


def _find_missing_features(payload: str) -> str:
    """Return the feature names that are missing from the payload's keys."""
    keys = let(
        parsed=_parse_single_object(payload, "map<string, string>"),
        result="map_keys(parsed.object)",
    )
    return f"array_except({_FEATURE_NAMES_SQL}, coalesce({keys}, array()))"


def parse_unquoted_features(payload: str) -> str:
    """Parse the 30 features into an array; null unless ``payload`` is a JSON object with all as unquoted numbers.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are treated as numbers. Extra keys are ignored, and duplicate keys
    use the last value.
    """
    # Spark also parses the string "NaN" as a number, and keeps a duplicate key's first value if the second is non-numeric.
    validated = f"""CASE
        WHEN typed.intact AND forall(found, number -> {is_finite("number")}) THEN found
        WHEN exists(found, number -> number IS NULL) THEN NULL
        WHEN forall({_extract_feature_tokens(payload)}, token -> token RLIKE '^[-0-9"]') THEN found
    END"""
    feature_values = array(f"typed.object.{name}" for name in FEATURE_NAMES)
    return let(
        typed=_parse_single_object(payload, _fields("double")),
        found=feature_values,
        result=validated,
    )


def _parse_numeric_token(token: str) -> str:
    """Parse a token as a double, returning NaN for non-finite literals and null for non-numeric tokens."""
    return f"""CASE
        WHEN {token} = 'true' THEN 1D
        WHEN {token} = 'false' THEN 0D
        WHEN {token} IN ({_NON_FINITE_LITERALS}) THEN {NAN}
        WHEN NOT startswith({token}, ' ') THEN try_cast({token} AS double)
        WHEN {token} RLIKE {text(_NON_FINITE_STRING_PATTERN)} THEN {NAN}
        ELSE try_cast(replace(regexp_extract({token}, {text(_DECIMAL_STRING_PATTERN)}, 1), '_') AS double)
    END"""


def _build_validation_result(
    verdict: str, reason: str = "NULL", numbers: str = "NULL", coerced: str = "NULL"
) -> str:
    return f"""named_struct('decodable', unquoted IS NOT NULL, 'verdict', '{verdict}', 'reason', string({reason}),
                            'coerced_features', int({coerced}), 'numbers', CAST({numbers} AS array<double>))"""


def _validate_amount(numbers: str, coerced: str) -> str:
    return f"""if(element_at({numbers}, -1) < 0,
                  {_build_validation_result("negative_amount", text(faults.NEGATIVE_AMOUNT))},
                  {_build_validation_result("accepted", numbers=numbers, coerced=coerced)})"""


def _validate_tokens(payload: str) -> str:
    invalid_feature = f"get({_FEATURE_NAMES_SQL}, fault)"
    coerced_count = "size(filter(tokens, token -> startswith(token, ' ') OR token IN ('true', 'false')))"
    validation_result = f"""CASE
        WHEN size(absent) > 0
            THEN {_build_validation_result("missing", f"concat({text(faults.MISSING_FEATURES)}, {format_name_list('absent')})")}
        WHEN fault < 0 THEN {_validate_amount("readings", coerced_count)}
        WHEN get(readings, fault) IS NULL
            THEN {_build_validation_result("not_numeric", f"concat({invalid_feature}, {text(faults.NOT_NUMERIC)})")}
        ELSE {_build_validation_result("not_finite", f"concat({invalid_feature}, {text(faults.NOT_FINITE)})")}
    END"""
    return let(
        tokens=_extract_feature_tokens(payload),
        absent=f"if(exists(tokens, token -> token IS NULL), {_find_missing_features(payload)}, array())",
        readings=f"transform(tokens, token -> {_parse_numeric_token('token')})",
        fault=f"int(array_position(transform(readings, number -> ({is_finite('number')}) IS TRUE), false)) - 1",
        result=validation_result,
    )


def validate_request_payload(payload: str) -> str:
    """Validate ``payload`` against the request rules, which also accept numeric strings and booleans.

    Returns a struct. ``verdict`` is ``missing``, ``not_numeric``, ``not_finite``, ``negative_amount`` or ``accepted``,
    and ``reason`` is the error message for the client. Accepted payloads include their 30 ``numbers`` and a count of
    ``coerced_features``. ``decodable`` indicates whether the payload also matches the stream schema.
    """
    return let(
        unquoted=parse_unquoted_features(payload),
        result=f"""if(forall(unquoted, number -> {is_finite("number")}),
                      {_validate_amount("unquoted", "0")},
                      {_validate_tokens(payload)})""",
    )


def serialize_transaction() -> str:
    """Serialize the feature columns as a JSON object. Nulls become ``NaN``; NaN and infinities are unquoted."""
    fields = (
        f"""'"{name}":' || string(coalesce({column}, {NAN}))"""
        for name, column in zip(FEATURE_NAMES, FEATURES)
    )
    return f"concat('{{', concat_ws(',', {', '.join(fields)}), '}}')"


def to_json_object(fields: Sequence[str], numeric_keys: Sequence[str] = ()) -> str:
    """Serialize named expressions as a single-line JSON object with explicit nulls and microsecond UTC timestamps.

    Spark quotes non-finite numbers; the quotes are removed for ``numeric_keys``.
    """
    timestamp_format = text("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    encoded = f"""to_json(struct({", ".join(fields)}),
                          map('ignoreNullFields', 'false', 'timeZone', 'UTC', 'timestampFormat', {timestamp_format}))"""
    if not numeric_keys:
        return encoded
    return f"""regexp_replace({encoded}, '("(?:{"|".join(numeric_keys)})":)"(NaN|-?Infinity)"', '$1$2')"""
