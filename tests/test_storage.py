"""Tests that table writes are atomic and intermediate files are written to the shared folder."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mealmart.operators.totals import make_additive_merge
from mealmart.sources import change_log
from mealmart.sources.batch_table import BatchTable
from mealmart.sources.folders import Folder
from mealmart.sources.versioned_table import VersionedTable
from mealmart.sources.workspace import materialize, get_shared_folder
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows

SCHEMA = "part int, amount bigint"


def with_injected_error(df):
    return df.withColumn(
        "amount", F.expr("if(amount > 0, raise_error('broken'), amount)")
    )


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    df = create_dataframe(spark, [(1, 10)], SCHEMA)
    assert table.read(SCHEMA).isEmpty()
    with pytest.raises(PySparkException, match="broken"):
        table.append(with_injected_error(df), "first")
    assert table.keys() == []
    table.append(df, "first")
    table.append(df, "first")
    assert_same_rows(table.read(SCHEMA), [(1, 10)])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), partition_by="part")

    open_table().create_if_missing(SCHEMA).replace(
        create_dataframe(spark, [(1, 1), (-2, 2), (None, 3)], SCHEMA)
    )
    for _ in range(2):
        open_table().merge(
            create_dataframe(spark, [(-2, 20), (None, 30), (4, 40)], SCHEMA),
            make_additive_merge("part"),
            "a",
        )
    assert_same_rows(open_table().read(), [(1, 1), (-2, 22), (None, 33), (4, 40)])
    assert len(list(tmp_path.glob("version=*/part=1"))) == 1
    assert [Path(path).name for path in open_table().superseded_paths()] == [
        "version=0000000001"
    ]


def test_merge_drops_emptied_partition(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="part")
    table.replace(create_dataframe(spark, [(1, 1), (2, 2)], SCHEMA))
    table.merge(
        create_dataframe(spark, [(2, 2)], SCHEMA),
        lambda existing_df, changes_df: existing_df.subtract(changes_df),
    )
    assert_same_rows(table.read(), [(1, 1)])


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    df = create_dataframe(spark, [(1, 10)], SCHEMA)
    table = VersionedTable(spark, str(tmp_path), partition_by="part").replace(df)
    with pytest.raises(PySparkException, match="broken"):
        table.merge(df, lambda existing_df, _: with_injected_error(existing_df))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), df)
    assert not list(tmp_path.glob("_drafts/*"))


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(spark, tmp_path):
    stale_writer = VersionedTable(spark, str(tmp_path)).create_if_missing(SCHEMA)
    VersionedTable(spark, str(tmp_path)).replace(
        create_dataframe(spark, [(1, 1)], SCHEMA)
    )
    with pytest.raises(FileExistsError):
        stale_writer.replace(create_dataframe(spark, [(2, 2)], SCHEMA))
    assert_same_rows(VersionedTable(spark, str(tmp_path)).read(), [(1, 1)])


def test_change_log_auto_compacts_and_deduplicates_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "COMPACTION_INTERVAL", 2)
    table = change_log.ChangeLog(
        str(tmp_path),
        create_dataframe(spark, [(1, 100)], SCHEMA),
        make_additive_merge("part"),
    )
    for stream_id, batch_id in [
        *(("b", batch_id) for batch_id in (0, 1, 1, 2, 3, 0, 4, 4)),
        ("a", 0),
    ]:
        table.append(create_dataframe(spark, [(1, 1)], SCHEMA), stream_id, batch_id)
    assert_same_rows(table.read(), [(1, 106)])
    assert len(list(tmp_path.glob("changes/batch=*"))) == 4


def test_only_first_completed_concurrent_draft_is_published(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "contested"))
    with pytest.raises(FileExistsError), folder.draft() as slow_draft:
        slow_draft.write_json("value.json", "slow")
        folder.remember(lambda: "quick")
    assert folder.read_json("value.json") == "quick"


def test_discard_refuses_to_delete_preexisting_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    assert tmp_path.exists()


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_path = get_shared_folder(spark).path.removeprefix("file:")
    assert files
    assert all(shared_path in file_path for file_path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_spark).path == "hdfs:///shared/mealmart"
