"""Tests for scratch storage and for table consistency under failed and retried writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tagscope.sources import storage, workspace
from tagscope.sources.incremental import IncrementalTable, UpsertTable, load_new_files
from tagscope.sources.tables import FILE_LINES_SCHEMA, overwrite_table, create_local_df
from tests.support import assert_rows, settings, get_shuffle_write_bytes

SCHEMA = "key string, value long"


def _with_injected_failure(rows):
    return rows.filter(F.raise_error("made-up stop").isNull())


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(0,), (1,), (2,)])


def test_temporary_scratch_deletes_only_its_own_files(spark):
    outer_df = workspace.materialize(spark.range(1))
    with workspace.temporary_scratch(spark):
        temp_files = workspace.materialize(spark.range(1)).inputFiles()
    assert temp_files and not any(storage.exists(spark, path) for path in temp_files)
    assert_rows(outer_df, [(0,)])


def test_overwrite_table_replaces_previous_output_but_not_unrelated_files(
    spark, tmp_path
):
    overwrite_table(spark.range(5), f"{tmp_path}/table")
    assert_rows(overwrite_table(spark.range(1), f"{tmp_path}/table"), [(0,)])
    (tmp_path / "notes.txt").write_text("not ours")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            overwrite_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_local_scratch_folder_is_rejected_on_cluster(spark, tmp_path, monkeypatch):
    def make_fake_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": str(tmp_path)}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    monkeypatch.setattr(workspace, "_single_machine_folder", None)
    assert (
        workspace.get_shared_folder(make_fake_session("local[2]"))
        == f"file:{tmp_path}/tagscope-scratch"
    )
    workspace.set_local_scratch_folder("named")
    assert workspace.get_shared_folder(make_fake_session("local[2]")) == "named"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(make_fake_session(master))


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = workspace.materialize(spark.range(3))
    spark.range(3).write.parquet(str(tmp_path / "table"))
    external_df = spark.read.parquet(str(tmp_path / "table"))
    scratch_files = scratch_df.inputFiles()
    workspace.release_materialized(scratch_df, external_df)
    assert not any(storage.exists(spark, file) for file in scratch_files)
    assert external_df.count() == 3


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert_rows(table.read(), [])
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("b", 2), ("c", 2), (None, 2)],
        [("c", None)],
    ):
        table.append(create_local_df(spark, rows, SCHEMA))
    snapshot_df = table.read()
    table.compact(max_folders=1)
    table.append(create_local_df(spark, [("a", 4)], SCHEMA))
    assert_rows(snapshot_df, [("a", 1), ("b", 2), ("c", None), (None, 2)])
    assert_rows(table.read(), [("a", 4), ("b", 2), ("c", None), (None, 2)])
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2


def test_compacting_small_changes_does_not_rewrite_a_large_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0L AS value"))
    base_files = set(table.read().inputFiles())
    for value in (1, 2, 3):
        table.append(
            create_local_df(spark, [("7", value), (f"new{value}", value)], SCHEMA)
        )
    table.compact(max_folders=2)
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({path.rsplit("/", 1)[0] for path in current_files}) == 2
    )
    assert_rows(
        table.read().filter("value > 0 OR key = '7'"),
        [("7", 3), ("new1", 1), ("new2", 2), ("new3", 3)],
    )


def test_writer_deletes_its_own_superseded_folders_after_retention_period(
    spark, tmp_path
):
    df = create_local_df(spark, [("a", 1)], SCHEMA)
    IncrementalTable(spark, str(tmp_path), SCHEMA).replace(df)
    table = IncrementalTable(spark, str(tmp_path), SCHEMA)
    table.replace(df)
    table.replace(df)
    previous_run_folder, _ = table.superseded_folders()
    table.retention_seconds = 0
    table.replace(df)
    assert table.superseded_folders() == [previous_run_folder]
    assert_rows(table.read(), [("a", 1)])


def test_small_writes_are_merged_without_shuffling_a_large_table(spark, tmp_path):
    def sum_by_key(rows):
        return rows.groupBy("key").agg(F.sum("value").alias("value"))

    table = IncrementalTable(spark, str(tmp_path), SCHEMA, sum_by_key, ["key"])
    table.append(spark.range(50_000).selectExpr("string(id) AS key", "1L AS value"))
    table.append(create_local_df(spark, [("7", 2), (None, 5)], SCHEMA))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        changed_df = table.read().filter("value > 1")
        assert_rows(changed_df, [("7", 3), (None, 5)])
    assert get_shuffle_write_bytes(changed_df) < 2_000


def test_append_with_same_batch_id_is_idempotent(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 0, 1, 1):
        table.append(create_local_df(spark, [("a", batch_id)], SCHEMA), batch_id)
        table.compact(max_folders=1)
    assert_rows(table.read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize("write", [UpsertTable.append, UpsertTable.replace])
def test_failed_write_leaves_previous_version_readable(spark, tmp_path, write):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_local_df(spark, [("a", 1)], SCHEMA))
    updates_df = workspace.materialize(create_local_df(spark, [("a", 2)], SCHEMA))
    with pytest.raises(Exception, match="made-up stop"):
        write(table, _with_injected_failure(updates_df))
    assert_rows(table.read(), [("a", 1)])
    write(table, updates_df)
    assert_rows(table.read(), [("a", 2)])


def test_retrying_partially_failed_load_does_not_duplicate_rows(spark, tmp_path):
    first_table, second_table = (
        IncrementalTable(spark, f"{tmp_path}/{name}", FILE_LINES_SCHEMA)
        for name in ("first", "second")
    )
    rows = [("a", 1, "x"), ("b", 1, "y")]

    def run_load(num_files: int, second_transform) -> None:
        lines_df = create_local_df(spark, rows[:num_files], FILE_LINES_SCHEMA)
        load_new_files(
            lines_df,
            f"{tmp_path}/record",
            {first_table: lambda df: df, second_table: second_transform},
        )

    with pytest.raises(Exception, match="made-up stop"):
        run_load(1, _with_injected_failure)
    for _ in range(2):
        run_load(2, lambda df: df)
        assert_rows(first_table.read(), rows)
        assert_rows(second_table.read(), rows)
