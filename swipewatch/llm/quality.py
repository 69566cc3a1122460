"""Heuristic quality rules applied as a short-circuit cascade, using only native Spark expressions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. The cheapest order is by
descending rejection rate per unit cost, with both estimated on a sample. Rule order never affects which documents are
kept.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.sql import array, let, text
from swipewatch.llm.text import WORD_PATTERN, split_words
from swipewatch.session import cached


def _count_matches(pattern: str) -> str:
    return (
        f"regexp_count({{text}}, {text(pattern).replace('{', '{{').replace('}', '}}')})"
    )


# Sorting makes identical trigrams adjacent. Words contain no spaces, so joining on a space is unambiguous.
_REPEATED_WORDS = let(
    every="{words}",
    windows="""sort_array(transform(slice(every, 1, greatest(size(every) - 2, 0)),
        (word, place) -> struct(concat_ws(' ', word, every[place + 1], every[place + 2]) AS content, place)))""",
    repeated="""filter(windows,
        (one, rank) -> one.content = get(windows, rank - 1).content OR one.content = get(windows, rank + 1).content)""",
    result="size(array_distinct(flatten(transform(repeated, one -> array(one.place, one.place + 1, one.place + 2)))))",
)

# SQL templates over ``{text}``, which is never null, and its ``{words}``.
QUALITY_METRICS = {
    "n_words": "size({words})",
    "word_chars": "length(concat_ws('', {words}))",
    "n_symbols": _count_matches(r"[#*$%&|<>]"),
    "n_lines": _count_matches(r"[^\x20\x09-\x0D][^\n]*"),
    "n_dup_lines": let(
        filled=rf"filter(split({{text}}, '\n'), line -> line RLIKE {text(WORD_PATTERN)})",
        result="size(filled) - size(array_distinct(filled))",
    ),
    "n_repeat_words": _REPEATED_WORDS,
    "n_lettered_words": _count_matches(r"\p{L}[^\x20\x09-\x0D]*"),
    "n_exclamations": _count_matches(r"[!?]{2,}"),
}


class QualityRule(NamedTuple):
    """``broken`` is the SQL failure condition, templated over ``{text}``, ``{words}`` and ``QUALITY_METRICS`` names."""

    name: str
    broken: str


class RuleEstimate(NamedTuple):
    """A rule's cost on the sample, and its rejection rate among documents that passed the preceding rules."""

    rule: QualityRule
    seconds: float
    rejection: float


TOO_SHORT = QualityRule("too_short", "{n_words} < 50")
REPETITIVE = QualityRule("repetitive", "100 * {n_repeat_words} > 50 * {n_words}")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("odd_word_length", "abs({word_chars} - 7 * {n_words}) > 5 * {n_words}"),
    QualityRule("many_symbols", "100 * {n_symbols} > 10 * {n_words}"),
    QualityRule("repeated_lines", "100 * {n_dup_lines} > 40 * {n_lines}"),
    QualityRule("few_letters", "100 * {n_lettered_words} < 70 * {n_words}"),
    QualityRule("shouting", "100 * {n_exclamations} > 10 * {n_words}"),
)

# Timing differences below this threshold are noise.
_MIN_COST_SECONDS = 0.001


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Apply ``rules`` to each full text, in the order ``plan_cascade`` chooses from about ``sample_rows`` rows.

    Adds ``kept``, ``rejected_by`` and the metrics named in ``report``; see ``apply_cascade``.
    """
    return apply_cascade(
        documents,
        [estimate.rule for estimate in plan_cascade(documents, rules, sample_rows)],
        report,
    )


def apply_cascade(
    documents: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first of ``rules`` that a document fails, or null) and the ``kept`` flag.

    Metrics named in ``report`` are added for every document and reused by the rules. Other metrics are computed only
    for documents that reach a rule that needs them. Null text is treated as empty, so its metrics are all 0. Rows are
    evaluated independently, regardless of id or length, so duplicates get the same result. Empty input gives no rows.
    """
    inputs_df = documents.select(F.struct("*").alias("given"), *_input_columns())
    expressions = _template_expressions()
    metrics_df = inputs_df.withColumns(
        {name: F.expr(expressions[name]) for name in report}
    )
    expressions.update(zip(report, report))
    when_clauses = "".join(
        f"WHEN {rule.broken.format(**expressions)} THEN {text(rule.name)} "
        for rule in rules
    )
    evaluated_df = metrics_df.withColumn(
        "rejected_by", F.expr(f"CASE WHEN false THEN '' {when_clauses}END")
    )
    added_columns = {*report, "rejected_by", "kept"}
    original_columns = (
        F.col("given")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    )
    return evaluated_df.select(
        *original_columns, *report, "rejected_by", F.isnull("rejected_by").alias("kept")
    )


def plan_cascade(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 1000
) -> list[RuleEstimate]:
    """Time each rule and count its rejections on a random sample, then order the rules by rejections per unit cost."""
    fraction = sample_rows / max(documents.count(), sample_rows)
    sampled_texts = documents.select("text").sample(fraction, seed=0).repartition(1)
    conditions = [
        f"coalesce({rule.broken.format(**_template_expressions())}, false)"
        for rule in rules
    ]
    with cached(sampled_texts.select(*_input_columns())) as sample:
        outcome_counts = sample.groupBy(F.expr(array(conditions))).count().collect()
        overhead = _time_condition(sample, "size(body_words) > octet_length(body)")
        costs = [
            max(_time_condition(sample, condition) - overhead, _MIN_COST_SECONDS)
            for condition in conditions
        ]
    return order_rules(
        rules, costs, {tuple(failed): count for failed, count in outcome_counts}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple, int],
) -> list[RuleEstimate]:
    """Order rules greedily by remaining documents rejected per unit cost, breaking ties by lower cost.

    ``outcome_counts`` counts documents per combination of failed rules, so overlapping rules are not double-counted.
    """
    remaining, pending, plan = Counter(outcome_counts), list(range(len(rules))), []
    while pending:
        rejections = {
            index: sum(count for failed, count in remaining.items() if failed[index])
            for index in pending
        }
        best = max(
            pending, key=lambda index: (rejections[index] / costs[index], -costs[index])
        )
        plan.append(
            RuleEstimate(
                rules[best], costs[best], rejections[best] / max(remaining.total(), 1)
            )
        )
        remaining = Counter(
            {failed: count for failed, count in remaining.items() if not failed[best]}
        )
        pending.remove(best)
    return plan


def _input_columns() -> tuple[Column, Column]:
    # Exploding a single-element array stops the optimizer from re-splitting the text for each rule in a later filter.
    return F.coalesce("text", F.lit("")).alias("body"), F.explode(
        F.array(split_words("text"))
    ).alias("body_words")


def _template_expressions() -> dict[str, str]:
    inputs = {"text": "body", "words": "body_words"}
    return inputs | {
        name: f"bigint({template.format(**inputs)})"
        for name, template in QUALITY_METRICS.items()
    }


def _time_condition(sample: DataFrame, condition: str) -> float:
    """Return the faster of two timings, since the first run includes compilation."""
    timings = []
    for _ in range(2):
        start_time = time.perf_counter()
        sample.selectExpr(f"count_if({condition})").collect()
        timings.append(time.perf_counter() - start_time)
    return min(timings)
