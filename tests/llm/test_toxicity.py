import random
import zlib

import numpy as np

from swipewatch.llm import queries
from swipewatch.llm.toxicity import (
    FtrlSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm import corpora
from tests.support import make_df, roc_auc

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_documents(spark, count=400):
    """Build document and label DataFrames where every fourth text contains the synthetic toxic term "grumblefish"."""
    rows = [
        (n, corpora.generate_text(n, 30) + (" Grumblefish!" if n % 4 == 0 else ""))
        for n in range(count)
    ]
    return corpora.make_documents_df(spark, rows), make_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(count)]
    )


def score_texts(spark, model, *texts):
    scored_df = score_toxicity(
        corpora.make_documents_df(spark, list(enumerate(texts))), model
    )
    return [row.toxicity for row in scored_df.orderBy("doc_id").collect()]


def test_sparse_model_detects_toxic_term_at_end_of_long_text(spark):
    model = fit_toxicity(*make_labelled_documents(spark))
    clean_score, toxic_score = score_texts(
        spark, model, "fine " * 100_000, "fine " * 100_000 + "grumblefishes"
    )
    assert len(model.features) < 20 and clean_score < 0.1 and toxic_score > 0.3


def test_skip_grams_capture_word_order(spark):
    def make_text(doc_id):
        first, last = ("you", "clod") if doc_id % 2 else ("clod", "you")
        prefix = corpora.generate_text(doc_id, 5)
        middle = corpora.generate_text(-doc_id - 0.5, 2)
        suffix = corpora.generate_text(str(doc_id), 5)
        return f"{prefix} {first} {middle} {last} {suffix}"

    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(600)]
    )
    model = fit_toxicity(
        corpora.make_documents_df(
            spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)]
        ),
        labels_df,
    )
    clean_score, toxic_score = score_texts(
        spark, model, make_text(1000), make_text(1001)
    )
    assert clean_score < 0.2 and toxic_score > 0.8


def test_fit_is_invariant_to_row_order_duplicates_and_invalid_labels(spark):
    docs_df, labels_df = make_labelled_documents(spark)
    settings = FtrlSettings(max_examples=150)
    invalid_labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(None, 1), (1, None), (2, 7), *((doc_id, 1) for doc_id in range(1000, 2000))],
    )
    model = fit_toxicity(docs_df, labels_df, settings)
    duplicated_df = corpora.with_conflicting_columns(
        docs_df.union(docs_df).repartition(5)
    )
    refit_model = fit_toxicity(
        duplicated_df, labels_df.union(labels_df).union(invalid_labels_df), settings
    )
    assert (
        np.array_equal(model.weights, refit_model.weights)
        and model.bias == refit_model.bias
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*corpora.make_edge_case_rows(), (None, "a grumblefish")]
    docs_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, rows)
    ).selectExpr("*", "1 AS toxicity")
    filtered_df = drop_toxic(docs_df, fit_toxicity(*make_labelled_documents(spark)))
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows) - 1
    )
    corpora.assert_conflicting_columns_preserved(filtered_df)
    random_labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, random.Random(doc_id or 0).randint(0, 1)) for doc_id, _ in rows],
    )
    assert all(
        0 <= score <= 1
        for score in score_texts(
            spark, fit_toxicity(docs_df, random_labels_df), None, "", "one"
        )
    )


def test_empty_training_set_yields_zero_scores(spark):
    empty_df = corpora.make_documents_df(spark, [])
    model = fit_toxicity(empty_df, make_df(spark, LABEL_SCHEMA, []))
    assert (
        score_texts(spark, model, None, "anything") == [0, 0]
        and score_toxicity(empty_df, model).collect() == []
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels = dict(corpora.read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in held_out)
    assert (
        roc_auc(
            [labels[row.doc_id] for row in held_out], [row.score for row in held_out]
        )
        > 0.85
    )
    assert np.mean([labels[row.doc_id] == row.predicted for row in held_out]) > 0.9
