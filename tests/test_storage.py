"""Test keyed tables and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwright.session import Limit
from reelwright.sources import folders
from reelwright.sources.keyed import KeyedTable
from reelwright.sources.scratch import materialize, shared_folder, short_lived, store
from tests.support import assert_rows, make_df, settings

SCHEMA = StructType().add("key", "long").add("value", "string")


def test_read_returns_latest_values_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, fold_every=3)
    expected = {}
    assert_rows(table.read(), [])
    batches = [
        {1: "z", 2: "z"},
        {2: "y", 3: "y"},
        {},
        {2: None, 4: "w"},
        {1: "v"},
        {1: "u", 2: "u"},
    ]
    for version, batch in enumerate(batches, start=1):
        table.upsert(make_df(spark, batch.items(), SCHEMA))
        expected |= batch
        assert table.version == version
        assert_rows(table.read(), expected.items())
    superseded = [
        f"{tmp_path}/{name}"
        for name in ("full/1", "changes/2", "changes/3", "changes/4")
    ]
    assert table.superseded_folders() == superseded
    assert not any(
        folder in path for path in table.read().inputFiles() for folder in superseded
    )


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(make_df(spark, [(key, "old") for key in range(100)], SCHEMA))
    before_upsert_df = table.read()
    table.upsert(make_df(spark, [(5, "new")], SCHEMA))
    assert spark.read.parquet(f"{tmp_path}/changes/2").count() == 1
    assert before_upsert_df.filter("value = 'new'").isEmpty()


def test_uncommitted_batch_is_ignored(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(make_df(spark, [(1, "kept")], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "create_marker", lambda *_: None)
        table.upsert(make_df(spark, [(1, "lost"), (2, "lost")], SCHEMA))
    assert_rows(table.read(), [(1, "kept")])
    table.upsert(make_df(spark, [(3, "next")], SCHEMA))
    assert_rows(table.read(), [(1, "kept"), (3, "next")])


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_temporary_folder_raises_if_path_exists(spark, tmp_path, monkeypatch):
    (tmp_path / "reelwright-taken").mkdir()
    monkeypatch.setattr(folders, "uuid4", lambda: SimpleNamespace(hex="taken"))
    with pytest.raises(FileExistsError):
        folders.TemporaryFolder(spark, str(tmp_path))


def test_short_lived_cleans_up_only_its_own_tables_on_failure(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), short_lived(spark):
        temp_files = materialize(outer_df).inputFiles()
        raise InterruptedError
    assert not any(folders.exists(spark, path) for path in temp_files)
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_stored_table_is_broadcastable_only_within_row_and_byte_limits(spark):
    stored = store(spark.range(100), largest=F.max("id"))
    assert (stored.row_count, stored.metrics, stored.can_broadcast) == (
        100,
        {"largest": 99},
        True,
    )
    for limit in (Limit.BROADCAST_ROWS, Limit.BROADCAST_BYTES):
        with settings(spark, {limit.key: "99"}):
            assert not stored.can_broadcast
