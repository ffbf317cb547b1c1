from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from queuecast.storage import files
from queuecast.storage import table as table_module
from queuecast.storage.revision import upsert_records, revise
from queuecast.storage.scratch import shared_folder, temporary
from queuecast.storage.table import Table
from tests.helpers import day, stopping_at, values


@pytest.fixture
def table(spark, store_dir) -> Table:
    return Table(spark, f"{store_dir}/things", ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        pairs, "key int, record_id int"
    ).coalesce(1)


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(values(table.read()))


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_upsert_overwrites_by_key_and_is_idempotent(table, rows):
    table.upsert(rows((1, 1), (2, 2)))
    before_df = table.read()
    for _ in range(2):
        table.upsert(rows((2, None), (3, 3)))
    assert read_sorted_rows(table) == [(1, 1), (2, None), (3, 3)]
    assert len(table.commits()) == 2
    assert sorted(values(before_df)) == [(1, 1), (2, 2)]


def test_rewrite_deletes_only_rows_in_scope(table, rows):
    table.replace(rows((1, 1), (2, 2), (3, 3)))
    table.rewrite(rows((3, 30), (4, 40)), lambda df: df.filter(F.col("key") > 1))
    assert read_sorted_rows(table) == [(1, 1), (3, 30), (4, 40)]
    table.merge(rows((2, 20)))
    assert read_sorted_rows(table) == [(1, 1), (2, 20), (3, 30), (4, 40)]


def test_interrupted_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, 1)))
    for write in (table.replace, table.upsert):
        with stopping_at("things"):
            write(rows((1, 2), (2, 2)))
        assert read_sorted_rows(table) == [(1, 1)]
    table.upsert(rows((3, 3)))
    assert read_sorted_rows(table) == [(1, 1), (3, 3)]


def test_batch_append_is_idempotent_after_compaction(table, rows):
    table.append(rows((1, 1)), batch_id=0)
    table.append(rows((2, 2)), batch_id=1)
    table.compact()
    table.append(rows((2, 2)), batch_id=1)
    assert read_sorted_rows(table) == [(1, 1), (2, 2)]


def test_merges_are_compacted_into_snapshot_without_deleting_files(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table.replace(rows((0, 0)))
    initial_files = set(Path(table.path).rglob("*"))
    table.merge(rows((1, 1)))
    table.merge(rows((1, 2)))
    assert (read_sorted_rows(table), len(table.commits())) == ([(0, 0), (1, 2)], 1)
    assert initial_files < set(Path(table.path).rglob("*"))


def test_appended_rows_are_compacted_at_most_once(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 1)
    for batch_id in range(4):
        table.append(rows((batch_id, 0)), batch_id)
    assert [(commit.number, commit.kind) for commit in table.commits()] == [
        (3, "snapshot"),
        (6, "snapshot"),
    ]
    assert read_sorted_rows(table) == [(key, 0) for key in range(4)]


def test_concurrent_write_fails_on_commit_conflict(spark, table, rows):
    def write_after_concurrent_commit(*args):
        Table(spark, table.path, table.key).merge(rows((1, 1)))
        Table._write(table, *args)

    with mock.patch.object(
        table, "_write", write_after_concurrent_commit
    ), pytest.raises(FileExistsError):
        table.merge(rows((2, 2)))
    assert read_sorted_rows(table) == [(1, 1)]


def test_only_newer_versions_replace_stored_rows(table, rows):
    upsert_records(table, rows((1, 5), (2, 5)))
    with revise(table, rows((1, 4), (2, 6), (3, 1))) as revision:
        assert sorted(values(revision.changes)) == [(2, 6), (3, 1)]
        assert values(revision.displaced) == [(2, 5)]
        assert read_sorted_rows(table) == [(1, 5), (2, 5)]
    assert read_sorted_rows(table) == [(1, 5), (2, 6), (3, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_temporary_table_is_cleaned_up_on_exception(spark, rows):
    with pytest.raises(ZeroDivisionError), temporary(rows((1, 1)), "test") as temp_df:
        (path,) = temp_df.inputFiles()
        assert files.exists(spark, path)
        raise ZeroDivisionError
    assert not files.exists(spark, path)
