"""Tests for atomic, incremental writes to warehouse tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillwise.session import get_shared_folder, create_small_dataframe
from tillwise.sources import tables
from tillwise.sources.warehouse import Warehouse
from tillwise.storage import Folder, materialized, replace_materialized


@pytest.fixture
def table(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir).table("notes")


@pytest.fixture
def notes(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id int, note string"
    ).coalesce(1)


def read_sorted_rows(table) -> list:
    return sorted(table.read().select("id", "note").collect())


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_replaced_from_its_own_rows(table, notes):
    original_df = table.replace(notes((1, "a")))
    table.replace(original_df.withColumn("note", F.upper("note")))
    assert read_sorted_rows(table) == [(1, "A")]
    assert original_df.collect() == [(1, "a")]


def test_interrupted_write_preserves_table_and_leaves_unused_folder(
    table, notes, stop_before
):
    table.replace(notes((1, "old")))
    with stop_before("notes"):
        table.replace(notes((2, "new")))
    assert read_sorted_rows(table) == [(1, "old")]
    (unused_folder,) = table.unused_folders()
    assert not any(unused_folder in file for file in table.read().inputFiles())


@pytest.mark.parametrize("pending_limit", [2, 32])
def test_upsert_inserts_updates_and_deletes(table, notes, monkeypatch, pending_limit):
    monkeypatch.setattr(tables, "UPSERTS_PER_MERGE", pending_limit)
    table.upsert(notes((1, "a"), (1, "b"), (2, "c"), (3, "d")), "id")
    table.upsert(notes((1, "e"), (4, "f")), "id", cleared=notes((1, None), (2, None)))
    assert read_sorted_rows(table) == [(1, "e"), (3, "d"), (4, "f")]
    table.upsert(notes((2, "g"), (2, "h")), "id")
    table.upsert(
        notes((1, "i"), (4, "j")).withColumn(tables.IS_REMOVAL, F.col("id") == 4), "id"
    )
    assert read_sorted_rows(table) == [(1, "i"), (2, "g"), (2, "h"), (3, "d")]


def test_upsert_compaction_preserves_base_files_and_tombstones(
    table, notes, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_MERGE", 2)
    (base_file,) = table.replace(notes((0, "removed"), (9, "kept"))).inputFiles()
    for row_id in range(1, 6):
        table.upsert(notes((row_id, "a")), "id", cleared=notes((row_id - 1, None)))
    assert read_sorted_rows(table) == [(5, "a"), (9, "kept")]
    assert base_file in table.read().inputFiles()
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_purge_deletes_only_unused_folders_from_current_application(table, notes):
    table.replace(notes((1, "old")))
    table.replace(notes((2, "new")))
    previous_run_folder = Path(table.folder.path, "from-an-earlier-run")
    previous_run_folder.mkdir()
    assert table.purge() == table.unused_folders() == [str(previous_run_folder)]
    assert read_sorted_rows(table) == [(2, "new")]


def test_appends_are_compacted(table, notes, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_MERGE", 2)
    rows = [(row_id, "a") for row_id in range(5)]
    for row in rows:
        table.append(notes(row))
    assert read_sorted_rows(table) == rows
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_batch_append_is_idempotent_and_rejects_gaps(table, notes):
    for batch_id in (0, 0, 1, 1):
        table.append(notes((batch_id, "a")), batch_id)
    assert read_sorted_rows(table) == [(0, "a"), (1, "a")]
    with pytest.raises(RuntimeError, match="awaits batch 2"):
        table.append(notes(), 3)


def test_replace_partitions_does_not_rewrite_other_partitions(table, notes):
    table.replace_partitions(notes((1, "kept"), (2, "changed"), (3, "emptied")), "note")
    unchanged_files = {
        file for file in table.read().inputFiles() if "note=kept" in file
    }
    table.replace_partitions(
        notes((4, "changed"), (5, "added")), "note", cleared=["emptied"]
    )
    assert read_sorted_rows(table) == [(1, "kept"), (4, "changed"), (5, "added")]
    assert table.partitions() == ["added", "changed", "kept"]
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def test_materialized_writes_to_checkpoint_dir(spark, notes):
    (file,) = materialized(notes((1, "a"))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_replace_materialized_deletes_only_superseded_scratch_table(table, notes):
    scratch_df = replace_materialized(table.replace(notes((1, "a"))), table.read())
    (file,) = scratch_df.inputFiles()
    assert replace_materialized(scratch_df, scratch_df.select("id")).collect() == [(1,)]
    assert not Path(file.removeprefix("file:")).exists()
    assert read_sorted_rows(table) == [(1, "a")]


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
