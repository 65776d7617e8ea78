"""Tests that published files and stored tables are updated atomically."""

import os
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, raise_error

from spokewise.operators.merging import add_up
from spokewise.sources import folder as folders
from spokewise.sources.catalog import save_table
from spokewise.sources.folder import HadoopFolder
from spokewise.sources.published_table import publish_table
from spokewise.sources.report_file import write_report
from spokewise.sources.stored_table import Load, VersionedTable
from spokewise.workspace import (
    materialise,
    release_checkpoints,
    get_shared_folder,
    replace_checkpoint,
)
from tests.support import make_df, rows

COUNTS_SCHEMA = "day STRING, station INT, rides BIGINT"
MERGE_COUNTS = partial(add_up, keys=["day", "station"])


def with_injected_failure(df, column):
    """Return a copy of the DataFrame that raises an error mid-job when evaluated."""
    return df.repartition(2).withColumn(
        column, coalesce(raise_error("stopped"), column)
    )


def simulate_new_run():
    folders._owned_names.clear()


def test_failed_write_preserves_previous_report_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_report(make_df(spark, "value STRING", [("old",)]), str(tmp_path))
    new_report = make_df(spark, "value STRING", [("new",)])
    with pytest.raises(PySparkException, match="stopped"):
        write_report(with_injected_failure(new_report, "value"), str(tmp_path))
    assert (tmp_path / "results.txt").read_text() == "old\n"
    write_report(new_report, str(tmp_path))
    assert (tmp_path / "results.txt").read_text() == "new\n"
    assert sorted(os.listdir(tmp_path)) == ["notes.txt", "results.txt"]


def test_empty_report_writes_empty_file(spark, tmp_path):
    write_report(make_df(spark, "value STRING", []), str(tmp_path / "with space"))
    assert (tmp_path / "with space" / "results.txt").read_bytes() == b""


def test_write_report_raises_if_target_is_directory(spark, tmp_path):
    (tmp_path / "results.txt").mkdir()
    with pytest.raises(IsADirectoryError):
        write_report(make_df(spark, "value STRING", [("line",)]), str(tmp_path))


def test_rename_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.write_text("old", "1")
    folder.write_text("new", "2")
    folder._scheme = "hdfs"
    folder._files = SimpleNamespace(
        rename=lambda *_: False, getUri=folder._files.getUri
    )
    folder.rename("new", "old")
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("old", "2")
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    counts = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1)])
    VersionedTable(spark, str(tmp_path)).merge(counts, MERGE_COUNTS, Load("first"))
    with pytest.raises(PySparkException, match="stopped"):
        VersionedTable(spark, str(tmp_path)).merge(
            with_injected_failure(counts, "rides"), MERGE_COUNTS, Load("second")
        )
    table = VersionedTable(spark, str(tmp_path))
    assert (rows(table.read()), [*table.applied_loads()]) == ([("a", 1, 1)], ["first"])
    for load_name in ("second", "first", "second"):
        table.merge(counts, MERGE_COUNTS, Load(load_name))
    assert (rows(table.read()), [*table.applied_loads()]) == (
        [("a", 1, 2)],
        ["first", "second"],
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day")
    table.replace(
        make_df(
            spark, COUNTS_SCHEMA, [("a", 1, 1), ("b", 1, 1), ("b", 2, 1), (None, 1, 1)]
        )
    )
    initial_files = set(table.read().inputFiles())
    table.merge(
        make_df(spark, COUNTS_SCHEMA, [("b", 1, 5), ("c", 1, 5), (None, 1, 5)]),
        MERGE_COUNTS,
    )
    expected = [(None, 1, 6), ("a", 1, 1), ("b", 1, 6), ("b", 2, 1), ("c", 1, 5)]
    assert rows(table.read()) == expected
    unchanged_files = initial_files & set(table.read().inputFiles())
    assert {Path(uri).parent.name for uri in unchanged_files} == {"day=a"}
    table.replace(make_df(spark, COUNTS_SCHEMA, [("d", 1, 1)]))
    assert rows(table.read()) == [("d", 1, 1)]


def test_writer_removes_only_its_own_stale_versions(spark, tmp_path):
    counts = make_df(spark, COUNTS_SCHEMA, [("a", 1, 1)])
    VersionedTable(spark, str(tmp_path)).replace(counts)
    simulate_new_run()
    previous_run_versions = set(tmp_path.glob("_versions/*"))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        reader_snapshot = table.read()
        table.replace(counts)
    assert rows(reader_snapshot) == rows(counts)
    versions = set(tmp_path.glob("_versions/*"))
    assert previous_run_versions < versions and len(versions) == 3


def test_append_keeps_layer_count_and_batch_log_bounded(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in [*range(10), 3]:
        table.append(
            spark.range(batch_id, batch_id + 1, 1, 1), Load("batches", (batch_id,))
        )
        assert len(table.folders()) <= 4
    assert rows(table.read()) == list(zip(range(10)))
    assert table.applied_loads() == {"batches": (9,)}


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_readers_see_only_latest_published_version(spark, tmp_path, partition_by):
    (tmp_path / "_notes.txt").write_text("mine")
    path_counts = []
    for run, day in enumerate("abbcc"):
        if run < 3:
            simulate_new_run()
        counts = make_df(spark, COUNTS_SCHEMA, [(day, 1, run), ("z", 2, run)]).coalesce(
            1
        )
        assert rows(publish_table(counts, str(tmp_path), *partition_by)) == rows(counts)
        assert rows(spark.read.parquet(str(tmp_path)).select(*counts.columns)) == rows(
            counts
        )
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert path_counts[1] < path_counts[2] == path_counts[3] == path_counts[4]
    assert (tmp_path / "_notes.txt").read_text() == "mine"


def test_failed_or_conflicting_publish_preserves_current_version(spark, tmp_path):
    counts, conflicting_counts = (
        make_df(spark, COUNTS_SCHEMA, [(day, 1, 1)]) for day in "ab"
    )
    published = publish_table(counts, str(tmp_path), "day")
    (tmp_path / "day=b").mkdir()
    with pytest.raises(PySparkException, match="stopped"):
        publish_table(with_injected_failure(counts, "rides"), str(tmp_path), "day")
    with pytest.raises(FileExistsError):
        publish_table(conflicting_counts, str(tmp_path), "day")
    assert rows(published) == rows(counts)


def test_save_table_rejects_overwrite_on_schema_mismatch(spark, tmp_path):
    save_table(spark.range(2), "unrelated", str(tmp_path / "one"))
    with pytest.raises(ValueError, match="other columns"):
        save_table(
            make_df(spark, COUNTS_SCHEMA, []), "unrelated", str(tmp_path / "two")
        )
    assert spark.table("unrelated").count() == 2


def test_materialise_writes_to_shared_folder(spark):
    checkpoint = materialise(spark.range(3))
    assert rows(checkpoint) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in f
        for f in checkpoint.inputFiles()
    )


def test_only_materialised_checkpoints_can_be_released(spark):
    old_checkpoint = materialise(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in old_checkpoint.inputFiles()]
    assert files and all(map(Path.exists, files))
    new_checkpoint = replace_checkpoint(old_checkpoint, old_checkpoint.filter("id > 0"))
    assert rows(new_checkpoint) == [(1,), (2,)] and not any(map(Path.exists, files))
    with pytest.raises(KeyError):
        release_checkpoints(spark.read.parquet(*new_checkpoint.inputFiles()))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
