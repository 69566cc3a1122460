"""Small corpora covering the edge cases that every operator must handle. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use internally for temporary columns and variables.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "start",
        "windows",
        "marks",
        "fields",
        "document_key",
        "root",
        "least",
        "leader",
        "row_no",
        "given",
    ),
    *(
        "body",
        "body_words",
        "total",
        "word",
        "rated_source",
        "name",
        "place",
        "count",
        "cell",
        "shard",
        "toxic",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, vocabulary=5000):
    """Generate ``num_words`` random words, some containing multibyte characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wWéж'[word_id % 4]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=num_words)
    )


def make_edge_case_rows():
    """Build rows with null/duplicate ids, null/empty/blank texts, (near-)duplicates, shared passages and repetition."""
    passage = generate_text("passage", 70)
    base_text = generate_text("base", 400)
    return [
        (1, base_text),
        (2, base_text),
        (3, base_text.replace(split_words(base_text)[200], "changed")),
        (-4, f"{generate_text(4, 30)} {passage}\n{generate_text(5, 30)}"),
        (5, f"\t{passage.replace(' ', '  ')}\r\n"),
        (6, None),
        (7, ""),
        (8, " \n\x0b\x0c "),
        (None, f"{passage} {generate_text(6, 60)}"),
        (None, None),
        (9, generate_text(9, 80)),
        (9, generate_text(9, 80)),
        (9, generate_text(10, 3)),
        (10, "a" * 3000),
        (11, "la di " * 700),
        (12, f"{generate_text(12, 60)} {generate_text(13, 5)} {generate_text(12, 60)}"),
        (13, "One word\x00 ÉTÉ \U0001f600"),
        (2**40, generate_text("long", 40_000) + " " + base_text),
    ]


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return make_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_preserved(result_df):
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
