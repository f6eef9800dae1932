"""Tests that tables stay consistent when writes are retried or interrupted."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Row

from ledgerloom import schemas
from ledgerloom.sources import files, scratch
from ledgerloom.sources.tables import SnapshotTable, Table
from tests.building import configured, list_data_files
from tests.comparing import assert_same_rows

SCHEMA = {"token": "string", "key": "string", "n": "bigint"}


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, ["token"])


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read(["a"]).isEmpty()


def test_replace_does_not_rewrite_other_partitions(extract, table):
    table.append(extract.table(SCHEMA, [("a", "x", 1), ("b", "x", 2)]))
    untouched_files = list_data_files(f"{table.path}/token=b")
    table.replace(extract.table(SCHEMA, [("a", "y", 3), ("007", "y", 4)]))
    assert_same_rows(
        table.read().collect(), [("a", "y", 3), ("b", "x", 2), ("007", "y", 4)]
    )
    assert list_data_files(f"{table.path}/token=b") == untouched_files


def test_append_missing_adds_only_new_keys(extract, table):
    table.append_missing(
        extract.table(SCHEMA, [("a", "x", 1), ("a", None, 2)]), ["key"]
    )
    table.append_missing(
        extract.table(SCHEMA, [("a", "x", 9), ("a", None, 9), ("a", "y", 3)]), ["key"]
    )
    assert_same_rows(
        table.read().collect(), [("a", "x", 1), ("a", None, 2), ("a", "y", 3)]
    )


def test_append_does_not_commit_temporary_files_from_interrupted_write(extract, table):
    table.append(extract.table(SCHEMA, [("a", "x", 1)]))
    shutil.copytree(
        f"{table.path}/token=a",
        f"{table.path}/_temporary/0/task_202401010000_0001_m_000000/token=b",
    )
    table.append(extract.table(SCHEMA, [("c", "x", 3)]))
    assert_same_rows(table.read().collect(), [("a", "x", 1), ("c", "x", 3)])


def test_upsert_recovers_from_crash_during_partition_overwrite(
    extract, table, monkeypatch
):
    table.append(
        extract.table(SCHEMA, [("a", "x", 1), ("a", None, 2), ("a", "kept", 3)])
    )
    updates_df = extract.table(
        SCHEMA, [("a", "x", 10), ("a", None, 20), ("a", "new", 40)]
    )

    def truncate_then_crash(self, _df):
        self.truncate(Row(token="a"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_overwrite", truncate_then_crash)
        table.upsert(updates_df, ["key"])
    assert table.read().isEmpty()

    table.upsert(updates_df, ["key"])
    assert_same_rows(
        table.read().collect(),
        [("a", "x", 10), ("a", None, 20), ("a", "kept", 3), ("a", "new", 40)],
    )

    table.replace(extract.table(SCHEMA, [("a", "later", 5)]))
    table.recover()
    assert_same_rows(table.read().collect(), [("a", "later", 5)])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_truncate_clears_only_target_partition(spark, extract, table, mode):
    table.append(extract.table(SCHEMA, [("../it's", "x", 1), ("b", "x", 2)]))
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.truncate(Row(token="../it's"))
    assert_same_rows(table.read().collect(), [("b", "x", 2)])


def test_uncommitted_snapshot_is_not_visible(spark, extract, tmp_path, monkeypatch):
    state_table = SnapshotTable(spark, str(tmp_path / "state"), SCHEMA)
    assert state_table.read().isEmpty()
    state_table.save(extract.table(SCHEMA, [("a", "x", 1)]))

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "touch", simulate_crash)
        state_table.save(extract.table(SCHEMA, [("a", "x", 2)]))
    assert state_table.read().first().n == 1

    state_table.save(state_table.read().selectExpr("token", "key", "n + 10 AS n"))
    assert state_table.read().first().n == 11


def test_writer_prunes_only_its_own_snapshots(spark, extract, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "VERSIONS_KEPT", 1)
    df = extract.table(SCHEMA, [("a", "x", 1)])
    SnapshotTable(spark, str(tmp_path / "state"), SCHEMA).save(df)
    second_writer = SnapshotTable(spark, str(tmp_path / "state"), SCHEMA)
    second_writer.save(df)
    second_writer.save(df)
    assert [
        int(name.split("-")[0])
        for name in files.list_directory(spark, second_writer.path)
    ] == [1, 3]


def test_csv_round_trips_edge_case_strings(extract, lake):
    values = [
        None,
        "",
        " ",
        " padded\t",
        'a,"b"',
        '""',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash",
    ]
    values += ["null", "#有効", "f" * 99_999]
    rows = [("AAA", *[value] * 5) for value in values]
    lake.method_sample.replace(extract.table(schemas.METHOD_SAMPLE, rows))
    assert_same_rows(lake.method_sample.read().collect(), rows)


def test_scratch_space_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    with scratch.scratch_space(spark):
        outer_df = scratch.materialize(spark.range(3))
        with scratch.scratch_space(spark):
            inner_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert not files.exists(spark, inner_file)
        assert outer_df.count() == 3
        assert Path(scratch.get_checkpoint_dir(spark)).name in inner_file
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert scratch.get_checkpoint_dir(spark) == str(tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
