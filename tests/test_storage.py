"""Test table storage, message channels and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from swipewatch import session
from swipewatch.operators.grouping import aggregate
from swipewatch.sources import channels
from swipewatch.sources.stored import CommitLog, KeyedTable, MergedTable, StoredTable
from tests.support import START, assert_same_rows, make_df, collect_rows


def make_id_name_df(spark, *rows):
    return make_df(spark, "id bigint, name string", rows)


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_append_accumulates_rows_and_replace_retains_old_files(
    spark, tmp_path, file_format
):
    table = StoredTable(spark, tmp_path, file_format, partition_by=["name"])
    with pytest.raises(FileNotFoundError):
        table.read()
    assert collect_rows(table.append(make_id_name_df(spark))) == []
    table.append(make_id_name_df(spark, (1, "a")))
    table.append(make_id_name_df(spark, (2, "b"), (2, "b")))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (2, "b")])
    files_before_replace = set(tmp_path.rglob("*"))
    table.replace(make_id_name_df(spark, (3, "007")))
    assert collect_rows(table.read()) == [(3, "007")]
    assert files_before_replace < set(tmp_path.rglob("*"))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(make_id_name_df(spark, (1, "a")), batch=0)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('lost'), 'x') AS name"
            ),
            batch=1,
        )
    assert collect_rows(table.read()) == [(1, "a")]
    for name in ("first attempt", "replay"):
        assert collect_rows(
            table.append(make_id_name_df(spark, (2, name)), batch=1)
        ) == [(2, "first attempt")]
    assert table.read().count() == 2 and collect_rows(table.read(before=1)) == [
        (1, "a")
    ]
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.append(
            make_id_name_df(spark, (3, "from a stream that started over")), batch=0
        )


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b"), (3, "b")], [(2, None)]], start=8
    ):
        table.upsert(make_id_name_df(spark, *rows), batch_id)
    assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "b")])
    table.compact()
    assert len(table.folders()) == 1
    table.upsert(make_id_name_df(spark, (2, "replay")), batch=10)
    table.upsert(make_id_name_df(spark, (3, "c")), batch=11)
    assert_same_rows(table.read(), [(1, "a"), (2, None), (3, "c")])
    assert_same_rows(table.read(before=10), [(1, "a"), (2, "b"), (3, "b")])


def make_totals_table(spark, path, max_commits):
    return MergedTable(
        spark,
        path,
        lambda partials_df: aggregate(partials_df, ["id"], "sum(total) AS total"),
        max_commits,
    )


def test_merge_accumulates_totals_and_respects_max_commits(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, max_commits=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.merge(
            make_df(spark, "id bigint, total bigint", [(9, 1), (batch_id, 1)]), batch_id
        )
        assert len(table.folders()) <= 2
    assert_same_rows(table.read(), [(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (9, 5)])
    assert_same_rows(table.read(before=4), [(0, 1), (1, 1), (2, 1), (3, 1), (9, 4)])


def test_upserts_are_compacted_without_rewriting_base_commit(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_commits=2)
    base_dirs = []
    for i in range(5):
        table.upsert(make_id_name_df(spark, (9, str(i)), (i, "once")))
        assert len(table.folders()) <= 2
        base_dirs.append(table.folders()[0])
    assert base_dirs[2] == base_dirs[4]
    assert_same_rows(table.read(), [(9, "4"), *((i, "once") for i in range(5))])


def test_commit_log_lookups_avoid_listing_full_history(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, tmp_path)
    listed_dirs = []
    for commit_number in range(0, 20_000, 500):
        commit_log.add_document("note", str(commit_number), commit_number)
    list_names = commit_log.files.names
    monkeypatch.setattr(
        commit_log.files,
        "names",
        lambda folder: listed_dirs.append(folder) or list_names(folder),
    )
    assert (
        commit_log.document("note"),
        commit_log.document("note", before=10_000),
    ) == ("19500", "9500")
    assert [commit.number for commit in commit_log.live()] == [19_500] and len(
        listed_dirs
    ) == 9


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    unscoped_df = session.materialize_as_table(spark.range(1), "kept")
    with session.scratch_scope(spark):
        (scoped_df,) = session.concurrently(
            spark, lambda: session.materialize_as_table(spark.range(1), "gone")
        )
    exists = [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (unscoped_df, scoped_df)
    ]
    assert exists == [True, False]


def test_kafka_reader_and_writer_options():
    spark, messages_df = MagicMock(), MagicMock()
    topic = channels.open_channel("kafka://a:1/cards?maxOffsetsPerTrigger=5000")
    broker_options = {"kafka.bootstrap.servers": "a:1"}
    records_df = messages_df.selectExpr.return_value
    topic.read_stream(spark), topic.read(spark), topic.write(
        messages_df
    ), topic.stream_writer(messages_df)
    spark.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="cards",
        startingOffsets="latest",
        maxOffsetsPerTrigger="5000",
        **broker_options,
    )
    spark.read.load.assert_called_once_with(
        format="kafka", subscribe="cards", **broker_options
    )
    records_df.write.save.assert_called_once_with(
        format="kafka", mode="append", topic="cards", **broker_options
    )
    records_df.writeStream.format.assert_called_once_with("kafka")
    records_df.writeStream.format.return_value.options.assert_called_once_with(
        topic="cards", **broker_options
    )


def test_kafka_message_id_uses_numeric_key_or_unique_fallback(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = [
        (b"42", "ゼ".encode(), 0, 0, START),
        (None, None, 0, 1, START),
        (b"word", b"{}", 1, 1, START),
    ]
    messages_df = channels.from_kafka_records(make_df(spark, schema, records))
    assert collect_rows(messages_df) == [
        (42, START, "ゼ"),
        (-2, START, None),
        (-(2**48) - 2, START, "{}"),
    ]
    assert collect_rows(channels.to_kafka_records(messages_df))[0] == ("42", "ゼ")


def test_open_channel_parses_uris():
    assert channels.open_channel("kafka://a:1,b:2/cards") == channels.KafkaTopic(
        "a:1,b:2", "cards"
    )
    assert channels.open_channel("hdfs:///cards") == channels.MessageFolder(
        "hdfs:///cards"
    )
    with pytest.raises(ValueError):
        channels.open_channel("kafka://a:1")


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    assert session.new_workspace_path(spark, "job").startswith(
        spark.conf.get(session.CHECKPOINT_SETTING)
    )
    assert session.new_workspace_path(spark, "job") != session.new_workspace_path(
        spark, "job"
    )


def test_local_session_creates_checkpoint_dir_when_unset():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).is_dir()


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
