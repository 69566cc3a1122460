"""Test CSV validation and ingestion against Python's ``csv`` reader. The malformed files here are synthetic."""

import csv
import io
import math
import re

import pytest

from swipewatch.jobs.datasets import ingest_deliveries
from swipewatch.operators.deliveries import validate_deliveries
from swipewatch.plans import datasets
from swipewatch.schema import get_required_fields
from swipewatch.sources.datasets import read_dataset, read_deliveries
from swipewatch.sources.tables import read_table
from tests.support import assert_same_rows, make_csv_text, make_df, collect_rows

REQUIRED_COLUMNS = get_required_fields()
NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf")
VALID_CSV = make_csv_text({}, {"Class": "1"})
EDGE_CASE_FILES = [
    *(
        None,
        "",
        "\n\n",
        make_csv_text(),
        VALID_CSV,
        VALID_CSV.rstrip(),
        VALID_CSV[:-20],
        "\n" + VALID_CSV.replace("\n", "\r\n\r\n"),
    ),
    f"\ufeff{VALID_CSV}",
    make_csv_text({"V1": "1"}, {"V1": "1"}, names=REQUIRED_COLUMNS[::-1]),
    make_csv_text(
        {"Memo": '"a, ""b""\nc"', "V2": '"2.5"'},
        {"Memo": '5" disc'},
        {"Memo": ""},
        names=("Memo", *REQUIRED_COLUMNS),
    ),
    make_csv_text({}, names=[f'"{name}"' for name in REQUIRED_COLUMNS]),
    make_csv_text(
        {},
        names=[
            name.lower() if name in ("V2", "Class") else name
            for name in REQUIRED_COLUMNS
        ],
    ),
    *(
        make_csv_text({}, {"V3": cell})
        for cell in (
            "",
            '""',
            "NA",
            "NaN",
            "inf",
            "-inf",
            "1e999",
            "1.5d",
            "0x1p3",
            '"1,5"',
        )
    ),
    *(
        make_csv_text({"Class": label})
        for label in ("1.9", "-0.5", "1.0", "2", "-1", "1e30", "inf")
    ),
    *(make_csv_text({"Amount": amount}) for amount in ("-0.01", "-0", ".5e1", "+5.")),
    make_csv_text({"Class": "yes", "V1": "inf"}, {"V9": "word", "Amount": "-1"}),
    make_csv_text({"V1": "word"}, {"V2": ""}),
]


def reference_parse_csv(text):
    """Parse and validate CSV text. Return ``(None, rows)`` if valid, or ``(error, None)`` for the first failed check."""
    records = csv.reader(io.StringIO((text or "").lstrip("\ufeff"), newline=""))
    header, *lines = [line for line in records if line] or [[]]
    if missing_columns := [name for name in REQUIRED_COLUMNS if name not in header]:
        return f"Missing required columns: {missing_columns}", None
    columns = {
        name: [dict(zip(header, line)).get(name, "") for line in lines]
        for name in REQUIRED_COLUMNS
    }
    if any(cell in ("", "NA", "NaN") for cells in columns.values() for cell in cells):
        return "Dataset contains missing values.", None
    if non_numeric_columns := [
        name
        for name, cells in columns.items()
        if not all(map(NUMBER_PATTERN.fullmatch, cells))
    ]:
        return f"Columns must be numeric: {non_numeric_columns}", None
    rows = [list(map(float, cells)) for cells in zip(*columns.values())]
    for error, is_invalid in (
        ("Dataset contains non-finite values.", lambda row: any(map(math.isinf, row))),
        ("Amount must be non-negative.", lambda row: row[-2] < 0),
        ("Class must contain only 0 and 1.", lambda row: int(row[-1]) not in (0, 1)),
    ):
        if any(map(is_invalid, rows)):
            return error, None
    return None, [(*row[:-1], int(row[-1])) for row in rows]


def expected_validation_results(files):
    parsed_files = [(file_id, *reference_parse_csv(text)) for file_id, text in files]
    return [
        (
            (file_id, False, error, None, None)
            if error
            else (file_id, True, None, len(rows), sum(row[-1] for row in rows))
        )
        for file_id, error, rows in parsed_files
    ]


def expected_lines(files):
    return [
        (file_id, n, *row)
        for file_id, text in files
        for n, row in enumerate(reference_parse_csv(text)[1] or [], start=1)
    ]


def make_deliveries_df(spark, files):
    return make_df(spark, "file_id bigint, csv_text string", files)


def test_validation_and_ingestion_match_reference_parser(spark, data_dir):
    files = collect_rows(
        read_table(spark, data_dir, "dataset_files").select("file_id", "csv_text")
    )
    assert_same_rows(
        datasets.validate_dataset_files(spark, data_dir),
        expected_validation_results(files),
    )
    assert_same_rows(
        datasets.ingest_dataset_files(spark, data_dir),
        expected_lines(files),
        tolerance=0,
    )


def test_reports_first_validation_error_for_edge_case_files(spark):
    files = list(enumerate(EDGE_CASE_FILES))
    assert_same_rows(
        validate_deliveries(make_deliveries_df(spark, files)),
        expected_validation_results(files),
    )


def test_unlabelled_files_do_not_require_class_column(spark):
    files_df = make_deliveries_df(
        spark,
        [
            (1, make_csv_text({}, names=REQUIRED_COLUMNS[:-1])),
            (2, make_csv_text({"Class": "word"})),
        ],
    )
    assert_same_rows(
        validate_deliveries(files_df, labelled=False),
        [(n, True, None, 1, None) for n in (1, 2)],
    )


def test_ingestion_is_idempotent(spark, tmp_path):
    files = list(enumerate(EDGE_CASE_FILES))
    ingest_deliveries(make_deliveries_df(spark, files[:12]), tmp_path)
    result = ingest_deliveries(make_deliveries_df(spark, files), tmp_path)
    assert_same_rows(result.accepted, expected_lines(files), tolerance=0)
    assert_same_rows(
        result.quarantined,
        [
            (*file, error)
            for file in files
            if (error := reference_parse_csv(file[1])[0])
        ],
    )


def test_ingests_csv_directory_into_training_dataset(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    table_path = tmp_path / "table"
    landing_dir.mkdir()
    (landing_dir / "bad.csv").write_text(make_csv_text({"V1": "NA"}))
    ingest_deliveries(read_deliveries(spark, landing_dir), table_path)
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, table_path)
    (landing_dir / "good.csv").write_text(VALID_CSV)
    assert (
        ingest_deliveries(
            read_deliveries(spark, landing_dir), table_path
        ).quarantined.count()
        == 1
    )
    assert_same_rows(
        read_dataset(spark, table_path).select("txn_id", "class_label"),
        [(1, 0), (2, 1)],
    )


def test_transaction_ids_are_independent_of_partitioning(spark, tmp_path):
    texts = {
        7 * i: make_csv_text(*({"Time": str(3 * i + line)} for line in (1, 2, 3)))
        for i in range(9)
    }
    files_df = make_df(spark, "file_id bigint, csv_text string", texts.items())
    for n_partitions in (2, 3):
        ingest_deliveries(
            files_df.repartition(n_partitions), tmp_path / str(n_partitions)
        )
        dataset_df = read_dataset(spark, tmp_path / str(n_partitions))
        assert_same_rows(
            dataset_df.select("txn_id", "time_s"), [(n, n) for n in range(1, 28)]
        )
