from collections import Counter

from swipewatch.llm import queries
from swipewatch.llm.quality import (
    TOO_SHORT,
    QualityRule,
    apply_cascade,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tests.llm import corpora
from tests.support import assert_same_rows, get_executed_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_metrics(text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_handle_edge_cases_and_conflicting_columns(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        (20, "a\n\n \n \na\na\r\na \na"),
        (21, "x x x x"),
        (22, "<a> & #b| ^"),
        (23, "a b"),
    ]
    result_df = evaluate_quality(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, rows)),
        report=METRIC_COLUMNS,
    )
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )
    corpora.assert_conflicting_columns_preserved(result_df.filter("kept"))


def test_each_rule_rejects_matching_text(spark):
    valid_text = corpora.generate_text(0, 100)
    texts_by_rule = {
        None: valid_text,
        "too_short": corpora.generate_text(0, 49),
        "repetitive": f"{valid_text} {valid_text}",
        "odd_word_length": valid_text.replace(" ", "abcdefghij "),
        "many_symbols": valid_text.replace(" ", "# "),
        "repeated_lines": valid_text + "\nhome" * 5,
        "few_letters": f"{valid_text} {' '.join(map(str, range(1000, 1100)))}",
        "shouting": valid_text.replace(" ", "!! "),
    }
    result_df = evaluate_quality(
        corpora.make_documents_df(
            spark, list(texts_by_rule.items()), "expected string, text string"
        )
    )
    assert_same_rows(
        result_df.select("expected", "rejected_by", "kept"),
        [(name, name, name is None) for name in texts_by_rule],
    )


def test_cascade_short_circuits_for_rejected_documents(spark):
    raising_rule = QualityRule(
        "trap", "if({n_words} < 50, raise_error('evaluated'), false)"
    )
    result_df = apply_cascade(
        corpora.make_documents_df(
            spark, [(1, "short"), (2, corpora.generate_text(0, 50))]
        ),
        [TOO_SHORT, raising_rule],
    )
    assert_same_rows(result_df.select("doc_id", "kept"), [(1, False), (2, True)])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    broad, cheap, redundant, rare = rules = [
        QualityRule(name, "") for name in ("broad", "cheap", "shadowed", "rare")
    ]
    outcome_counts = {
        (1, 1, 1, 0): 30,
        (1, 0, 0, 0): 30,
        (0, 0, 0, 1): 10,
        (0, 0, 0, 0): 30,
    }
    plan = order_rules(rules, [10, 1, 2, 2], outcome_counts)
    assert [(step.rule, step.rejection) for step in plan] == [
        (cheap, 0.3),
        (rare, 1 / 7),
        (broad, 0.5),
        (redundant, 0),
    ]


def test_plan_cascade_orders_selective_rule_first(spark):
    docs_df = corpora.make_documents_df(
        spark, [(i, corpora.generate_text(i, 40 + i % 20)) for i in range(2000)]
    )
    first, second = plan_cascade(
        docs_df,
        [QualityRule("idle", "{n_repeat_words} < 0"), TOO_SHORT],
        sample_rows=400,
    )
    assert (
        first.rule == TOO_SHORT
        and 0.4 < first.rejection < 0.6
        and second.rejection == 0
    )


def test_handles_empty_input(spark):
    assert evaluate_quality(corpora.make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_metrics_and_labels_without_python_udfs(
    spark, data_dir
):
    result_df = queries.quality_verdicts(spark, data_dir)
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )
    documents = corpora.read_table_rows(data_dir, "documents", "doc_id", "text")
    expected_metrics = [
        (doc_id, *reference_metrics(text)) for doc_id, text in documents
    ]
    assert_same_rows(
        result_df.drop("kept"),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics],
    )
    labels = dict(corpora.read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = result_df.collect()
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
