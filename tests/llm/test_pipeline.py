from collections import Counter

import pytest
import tokenizers

import corpus_pipeline
from swipewatch.llm.tokenizing import default_tokenizer_path
from swipewatch.session import materialize_as_table
from tests.llm import corpora
from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_and_read_documents(spark, directory, rows, labels):
    full_rows = [
        (doc_id, text, "en", "web", text and len(text) or None) for doc_id, text in rows
    ]
    corpora.with_conflicting_columns(make_df(spark, SCHEMA, full_rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "grumblefish" is a synthetic toxic term.
    texts = {
        i: corpora.generate_text(i, 200) + " grumblefish" * (i % 5 == 0)
        for i in range(200)
    }
    passage = corpora.generate_text("passage", 60)
    texts |= {
        201: texts[1],
        202: f"{passage} {corpora.generate_text(202, 200)}",
        203: f"{passage} {corpora.generate_text(203, 200)}",
    }
    docs_df = input_df = write_and_read_documents(
        spark, tmp_path, texts.items(), [(i, int(i % 5 == 0)) for i in range(150)]
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, str(tmp_path)), name)
        results.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, encoded = results

    assert {row.doc_id for row in filtered} == {
        doc_id for doc_id in texts if doc_id % 5
    }
    assert {row.doc_id for row in filtered} - {row.doc_id for row in deduplicated} == {
        201
    }
    texts[203] = corpora.generate_text(203, 200)
    assert {row.doc_id: (row.text, row.n_chars) for row in trimmed} == {
        row.doc_id: (texts[row.doc_id], len(texts[row.doc_id])) for row in deduplicated
    }
    assert set(mixed) == set(trimmed) and len(mixed) == pytest.approx(
        1.5 * len(trimmed), rel=0.1
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.token_ids == reference_tokenizer.encode(texts[row.doc_id]).ids
        for row in encoded
    )


@pytest.mark.parametrize(
    "rows", [corpora.make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    write_and_read_documents(spark, tmp_path, rows, [(None, 1), (1, None)])
    output_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    # Deduplication drops the exact duplicate and all but the first blank text. The edited copy is
    # retained because its fingerprint is at Hamming distance 5.
    assert output_ids == {doc_id for doc_id, _ in rows} - {2, 7, 8}
