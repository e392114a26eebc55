"""Tests for table storage, including atomic table replacement."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tillwatch import cli
from tillwatch.sources.folders import Scratch, materialize, work_folder
from tillwatch.streaming.tables import AppendTable, UpsertTable


def test_table_can_be_replaced_from_itself(spark, store):
    store.replace("numbers", spark.range(3))
    store.replace(
        "numbers", store.read("numbers").selectExpr("id * 2 AS id").filter("id > 0")
    )
    assert sorted(store.read("numbers").collect()) == [(2,), (4,)]
    assert (store.row_count("numbers"), store.tables()) == (2, ["numbers"])


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        store.replace(
            "numbers",
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            ),
        )
    assert store.read("numbers").count() == 3


def test_ignores_data_without_commit_marker(spark, store):
    spark.range(3).write.parquet(f"{store.folder.path}/numbers/00000001-0a1b2c3d")
    assert not store.exists("numbers")
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_replace_does_not_delete_files(spark, store):
    store.replace("numbers", spark.range(3))
    paths_before = set(Path(store.folder.path).rglob("*"))
    store.replace("numbers", spark.range(0))
    assert paths_before < set(Path(store.folder.path).rglob("*"))
    assert store.read("numbers").dtypes == [("id", "bigint")]


def test_only_replaced_versions_are_listed_as_superseded(spark, store, capsys):
    store.replace("numbers", spark.range(3))
    previous_location = store.location("numbers")
    store.replace_all({"numbers": spark.range(4), "others": spark.range(5)})
    assert cli.main(["superseded", store.folder.path]) == 0
    assert capsys.readouterr().out.split() == [previous_location]


def test_view_shows_new_version_only_after_republishing(spark, store):
    store.replace("numbers", spark.range(3))
    store.publish_views("views_test")
    store.replace("numbers", spark.range(0))
    assert spark.table("views_test.numbers").count() == 3
    store.publish_views("views_test")
    assert spark.table("views_test.numbers").count() == 0


def test_write_record_rejects_overwrite(store):
    store.folder.write_record("note.json", {"try": 1})
    with pytest.raises(FileExistsError):
        store.folder.write_record("note.json", {"try": 2})
    assert store.folder.read_record("note.json") == {"try": 1}


def test_work_folder_requires_shared_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs://shared/checkpoints"
    assert work_folder(mock_spark, "job").path.startswith("hdfs://shared/checkpoints/")
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(mock_spark, "job")


def test_scratch_space_deletes_only_its_own_files_on_exit(spark):
    with Scratch(spark) as scratch:
        temp_df = scratch.table(spark.range(5))
        materialized_df = materialize(temp_df)
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert materialized_df.count() == 5


def test_append_is_idempotent_per_batch(spark, store):
    log = AppendTable(store.folder)
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert sorted(log.read().collect()) == [(0,), (1,)]
    assert log.last_batch() == 1


def test_upsert_table_reads_are_consistent_across_snapshots(spark, store):
    totals = UpsertTable(store.folder, "id", snapshot_every=2)
    expected_states = [{0: -1, 9: -1}]
    totals.seed(spark.range(0, 10, 9).selectExpr("id", "-1 AS batch"))
    for batch_id in range(3):
        totals.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS batch"
            ),
        )
        expected_states.append(
            expected_states[-1] | {batch_id: batch_id, batch_id + 1: batch_id}
        )
    assert len((store.folder / "snapshots").names("*.json")) == 2
    assert [
        dict(totals.read(before=batch_id).collect()) for batch_id in range(4)
    ] == expected_states
    assert totals.read(keys=spark.range(9, 20)).collect() == [(9, -1)]
