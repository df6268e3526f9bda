"""Store transactions are atomic across tables, and scratch directories are cleaned up automatically."""

from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfrank.concurrency import run_concurrently
from shelfrank.schemas import INT, TEXT, schema
from shelfrank.settings import MAX_BUCKET_ROWS
from shelfrank.sources import store as store_module
from shelfrank.sources.scratch import scratch_folder, scratch_scope, get_checkpoint_dir
from shelfrank.sources.store import Store, Table
from tests.support import assert_rows_equal, make_dataframe, session_settings

COLUMNS = schema(owner=TEXT, value=INT)
KEYED_TABLE = Table("keyed", COLUMNS, key=("owner",))
APPEND_TABLE = Table("log", COLUMNS, append=True)
OVERWRITE_TABLE = Table("latest", COLUMNS)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


def commit(store: Store, rows: list[tuple], *tables: Table) -> None:
    with store.transaction():
        for table in tables:
            store.write(table, make_dataframe(store.spark, COLUMNS, rows), len(rows))


def test_write_upserts_appends_or_overwrites(spark, store):
    first_batch = [("a", 1), ("a", 2), ("b", 3)]
    second_batch = [("a", 4), ("", None)]
    assert store.is_empty and store.read(KEYED_TABLE).collect() == []
    commit(store, first_batch, KEYED_TABLE, APPEND_TABLE, OVERWRITE_TABLE)
    commit(store, second_batch, KEYED_TABLE, APPEND_TABLE, OVERWRITE_TABLE)

    reopened = Store(spark, store.folder)
    assert (
        reopened.tables == [KEYED_TABLE, APPEND_TABLE, OVERWRITE_TABLE]
        and reopened.tables[0].schema == COLUMNS
    )
    assert_rows_equal(reopened.read(KEYED_TABLE), [("b", 3), *second_batch])
    assert_rows_equal(reopened.read(APPEND_TABLE), first_batch + second_batch)
    assert_rows_equal(reopened.read(OVERWRITE_TABLE), second_batch)
    assert_rows_equal(
        Store(spark, store.folder, version=0).read(KEYED_TABLE), first_batch
    )


def test_aborted_transaction_is_not_visible_to_readers(spark, store):
    commit(store, [("a", 1)], KEYED_TABLE)
    with pytest.raises(InterruptedError), store.transaction():
        store.write(KEYED_TABLE, make_dataframe(spark, COLUMNS, [("a", 2)]))
        raise InterruptedError

    reopened = Store(spark, store.folder)
    assert_rows_equal(reopened.read(KEYED_TABLE), [("a", 1)])
    assert_rows_equal(spark.read.parquet(*reopened.unused_folders()), [("a", 2)])


def test_commit_from_stale_version_is_rejected(spark, store):
    commit(Store(spark, store.folder), [("a", 1)], KEYED_TABLE)
    with pytest.raises(FileExistsError):
        commit(store, [("a", 2)], KEYED_TABLE)
    assert_rows_equal(Store(spark, store.folder).read(KEYED_TABLE), [("a", 1)])


@pytest.mark.parametrize("bucket_rows", [MAX_BUCKET_ROWS.default, 100])
def test_repeated_writes_are_compacted(store, monkeypatch, bucket_rows):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    batches = [[(str(owner), 0) for owner in range(2_000)]]
    batches += [[(str(i), i), ("often", i)] for i in range(1, 7)]
    with session_settings(store.spark, {MAX_BUCKET_ROWS: bucket_rows}):
        for rows in batches:
            commit(store, rows, KEYED_TABLE, APPEND_TABLE)

    written_rows = [row for rows in batches for row in rows]
    assert_rows_equal(store.read(KEYED_TABLE), dict(written_rows).items())
    assert_rows_equal(store.read(APPEND_TABLE), written_rows)
    keys_df = make_dataframe(
        store.spark, COLUMNS, [("often",), ("often",), ("2",), ("99",), ("absent",)]
    )
    assert_rows_equal(
        store.lookup(KEYED_TABLE, keys_df), [("often", 6), ("2", 2), ("99", 0)]
    )
    assert (
        len({Path(file).parent for file in store.read(APPEND_TABLE).inputFiles()}) <= 3
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    create_dir = partial(scratch_folder, spark)
    outer_dir = Path(create_dir())
    with scratch_scope(spark):
        inner_dirs = [
            Path(path)
            for path in (create_dir(), *run_concurrently(spark, create_dir, create_dir))
        ]
        assert all(path.is_dir() for path in inner_dirs)
    assert outer_dir.is_dir() and not any(path.exists() for path in inner_dirs)
    assert outer_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
