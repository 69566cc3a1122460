"""Test request and stream payload validation against Python's JSON parser and float conversion.

All payloads, including the corrupted ones, are synthetic test data.
"""

import json
import math
import random

import pytest

from swipewatch.operators import messages, requests
from swipewatch.schema import FEATURE_NAMES, FEATURES
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_df,
    make_linear_bundle,
    payload,
    collect_rows,
    make_transaction,
)

TOKENS = [
    *(
        "1",
        "-0",
        "-0.0",
        "1e3",
        "1E-400",
        "1e999",
        "-1e999",
        "123456789012345678901234567890",
        "0.30000000000000004",
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "+Infinity",
        "INF",
        "+INF",
        "-INF",
        "nan",
        "01",
        "1.",
        ".5",
        "+1",
        "0x10",
    ),
    *("true", "false", "null", "[1]", "[]", '{"raw": 1}', "'1'", ""),
    *map(
        json.dumps,
        [
            "1.5",
            " 1.5\n",
            "\u00a01\u2003",
            "+1",
            "1.",
            ".5",
            "1_0",
            "1e1_0",
            "1__0",
            "_1",
            "1_",
            "1_.5",
        ],
    ),
    *map(
        json.dumps,
        [
            "",
            " ",
            ".",
            "e5",
            "1e",
            "1.5d",
            "1f",
            "0x10",
            "12,50",
            "1 2",
            "1e999",
            "true",
            "null",
            "--1",
        ],
    ),
    *map(
        json.dumps,
        ["NaN", "-nan", "INF", "+Infinity", " -iNf ", "infinit", '"NaN"', '"1"', "1\\"],
    ),
    '"\\u0031.5"',
    '"\\x"',
    '"1\n"',
]
VALID_PAYLOAD = payload()
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "junk",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{VALID_PAYLOAD}]",
        f'{{"transaction": {VALID_PAYLOAD}}}',
    ),
    *(
        f" \n{VALID_PAYLOAD}\r\n",
        f"{VALID_PAYLOAD} junk",
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD}}}",
        f"{VALID_PAYLOAD},",
    ),
    *(
        f'{VALID_PAYLOAD},{{"end":0}}]',
        f'{VALID_PAYLOAD},{{"end":0}}]}}',
        f'{VALID_PAYLOAD}],"more":[1',
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.lower(),
    ),
    *(
        f"{VALID_PAYLOAD[:-1]},{extra}}}"
        for extra in (
            "",
            '"V1": "x"',
            '"V1": 5',
            '"V1": null',
            '"end": "x"',
            '"x": INF',
        )
    ),
    *(
        f'{{"V1": "x", {VALID_PAYLOAD[1:]}',
        VALID_PAYLOAD.replace('"V1"', '"\\u00561"'),
        VALID_PAYLOAD.replace('"V1"', '" V1"'),
    ),
    payload(memo='quote " backslash \\ line \n ゼ INF', nested={"Amount": -1}),
    payload(without=("Time", "V7")),
    payload(V1=math.inf, V2="x"),
    payload(V1="x", V2=math.inf, Amount=-1),
    payload(V28=None, Amount=-1),
]


def make_payload_with_token(feature_name, token):
    return payload(**{feature_name: "@"}).replace('"@"', token)


def generate_corrupted_payload(rng):
    features = {
        name: round(rng.gauss(1, 1), 2) for name in rng.sample(FEATURE_NAMES, 3)
    }
    text = payload(**features, memo="a\\b")
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(['"', "\\", ",", "]", "}", "[", " ", "", "e", "-"])
        + text[index + 1 :]
    )


@pytest.fixture(scope="module")
def payloads():
    rng = random.Random(1)
    return [
        *EDGE_CASE_PAYLOADS,
        *(
            make_payload_with_token(name, token)
            for name in ("V3", "Amount")
            for token in TOKENS
        ),
        *(VALID_PAYLOAD[:length] for length in range(0, len(VALID_PAYLOAD), 7)),
        *(generate_corrupted_payload(rng) for _ in range(1500)),
    ]


def parse_json_object(text):
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return document if isinstance(document, dict) else {}


def expected_request(text):
    document = parse_json_object(text)
    null_features = [None] * len(FEATURES)
    if missing_features := [name for name in FEATURE_NAMES if name not in document]:
        return (
            False,
            f"Missing required feature columns: {missing_features}",
            *null_features,
        )

    def get_violated_rule(value):
        try:
            return None if math.isfinite(float(value)) else "finite"
        except (TypeError, ValueError):
            return "numeric"

    errors = [
        f"{name} must be {get_violated_rule(document[name])}."
        for name in FEATURE_NAMES
        if get_violated_rule(document[name])
    ]
    if errors or float(document["Amount"]) < 0:
        return False, (errors or ["Amount must be non-negative."])[0], *null_features
    return True, None, *(float(document[name]) for name in FEATURE_NAMES)


def make_messages_df(spark, raw_payloads):
    return make_df(
        spark,
        "txn_messages",
        [(message_id, START, text) for message_id, text in enumerate(raw_payloads)],
    )


def test_request_validation_matches_python_reference(spark, payloads):
    result_df = requests.validate_payloads(
        make_messages_df(spark, payloads).drop("produced_at")
    )
    for message_id, *actual in collect_rows(result_df):
        assert tuple(actual) == expected_request(payloads[message_id]), payloads[
            message_id
        ]
    assert result_df.count() == len(payloads)


def test_decode_accepts_only_objects_with_unquoted_numeric_features(spark, payloads):
    features = [
        [parse_json_object(text).get(name) for name in FEATURE_NAMES]
        for text in payloads
    ]
    valid_ids = {
        message_id
        for message_id, values in enumerate(features)
        if {type(value) for value in values} <= {int, float}
    }
    messages_df = make_messages_df(spark, payloads)
    decoded_df = messages.decode(messages_df).select("message_id", *FEATURES)
    assert_same_rows(
        decoded_df,
        [(message_id, *map(float, features[message_id])) for message_id in valid_ids],
        tolerance=0,
    )
    assert {
        row[0] for row in collect_rows(messages.get_undecodable_messages(messages_df))
    } == set(range(len(payloads))) - valid_ids


def test_dead_letters_preserve_source_payload(spark, payloads):
    rejected_df = messages.get_undecodable_messages(make_messages_df(spark, payloads))
    dead_letters_df = messages.decode_dead_letters(
        messages.encode_dead_letters(rejected_df, "produced_at")
    )
    for dead_letter in dead_letters_df.toArrow().to_pylist():
        source_payload = payloads[dead_letter["message_id"]]
        assert (dead_letter["source_payload"], dead_letter["processed_at"]) == (
            source_payload,
            START,
        )
        assert json.loads(dead_letter["payload"]) == {
            "source_payload": source_payload,
            "reason": "schema_validation_failed",
            "processed_at": "2026-03-08T00:00:00.000000Z",
        }


def test_rejection_reasons_in_strict_and_non_strict_routing(spark):
    cases = {
        payload(extra=1): (None, None),
        payload(without=["V7"]): (
            "schema_validation_failed",
            "Missing required feature columns: ['V7']",
        ),
        payload(V1=None): ("schema_validation_failed", "V1 must be numeric."),
        payload(V1="1.5"): ("schema_validation_failed", None),
        payload(V1=True): ("schema_validation_failed", None),
        payload(V1="NaN"): ("schema_validation_failed", "V1 must be finite."),
        payload(V1=math.nan): ("non_finite_value", "V1 must be finite."),
        payload(V1=-math.inf): ("non_finite_value", "V1 must be finite."),
        payload(Amount=-1): (None, "Amount must be non-negative."),
    }
    for strict in (False, True):
        accepted_df, rejected_df = messages.route_messages(
            make_messages_df(spark, cases), strict
        )
        actual = collect_rows(
            accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
                "message_id", "reason"
            )
        )
        assert sorted(actual) == list(
            enumerate(reasons[strict] for reasons in cases.values())
        )


def test_published_floats_round_trip_exactly(spark):
    edge_values = {
        "v1": 0.1 + 0.2,
        "v2": 5e-324,
        "v3": 1.7976931348623157e308,
        "v4": math.inf,
        "v5": -math.inf,
        "v6": math.nan,
    }
    row = make_transaction(7, class_label=1, v7=None, **edge_values)
    published_df = messages.encode_transactions(make_df(spark, "transactions", [row]))
    expected = tuple(
        math.nan if row[column] is None else row[column] for column in FEATURES
    )
    parsed_payload = json.loads(published_df.first().payload)
    assert tuple(parsed_payload) == FEATURE_NAMES
    assert repr(tuple(parsed_payload.values())) == repr(expected)
    assert repr(
        collect_rows(messages.decode(published_df).select("message_id", *FEATURES))
    ) == repr([(7, *expected)])


def test_display_format_rounds_values_and_handles_time_overflow(spark):
    times = [-7.9, 2.0**63, -(2.0**63), -1e30]
    produced_at = timestamp_at(hours=2, minutes=30, microseconds=999999)
    rows = [
        (message_id, produced_at, payload(Time=time, Amount=-0.125))
        for message_id, time in enumerate(times)
    ]
    bundle = make_linear_bundle("a-version-that-is-too-long", intercept=-1e-7)
    display_df = messages.format_for_display(
        bundle.score(
            messages.get_scorable_messages(make_df(spark, "txn_messages", rows))
        ),
        "produced_at",
    )
    common_values = (-0.13, 0.5, 0, "a-version-that-i", "2026-03-08 02:30:00")
    assert_same_rows(
        display_df,
        [
            (0, -7, *common_values),
            (1, None, *common_values),
            (2, -(2**63), *common_values),
            (3, None, *common_values),
        ],
    )
