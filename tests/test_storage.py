"""Test versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from buyerlens.plans import storage
from buyerlens.session import run_concurrently
from buyerlens.sources import versioned
from buyerlens.sources.scratch import materialize, scratch_scope, get_shared_folder
from buyerlens.sources.tables import create_local_df
from buyerlens.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, out):
    return VersionedTable(spark, out, SCHEMA, key=["name"], max_folders=3)


def test_missing_table_reads_as_empty(table):
    assert table.last_version() == -1
    assert table.read().dtypes == [("name", "string"), ("total", "bigint")]
    assert collect_sorted_rows(table.read()) == []


def test_upsert_keeps_latest_row_per_key(table, rows):
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), 1)
    table.upsert(rows(("a", 2), (None, 2)), 2)
    table.upsert(rows(("a", None), ("c", 3)), 3)
    assert collect_sorted_rows(table.read()) == [
        ("a", None),
        ("b", 1),
        ("c", 3),
        (None, 2),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 1), ("b", 1), (None, 1)]


def test_read_ignores_uncommitted_writes(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = (
        rows(("b", 2))
        .repartition(1)
        .withColumn("total", raise_error("stop").cast("long"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    table.replace(rows(("c", 3)))
    (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("total", col("total") + 1))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_replaying_versions_is_idempotent_across_compactions(table, rows):
    for version in range(1, 7):
        for _ in range(2):
            batch_df = rows(("all", 1), ("all", 1), (None, 1), (f"v{version}", 1))
            table.accumulate(batch_df, version, {"total": F.sum})

    assert collect_sorted_rows(table.read()) == [
        ("all", 12),
        *((f"v{n}", 1) for n in range(1, 7)),
        (None, 6),
    ]
    scanned_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded_paths()}
    assert len(scanned_dirs) == table.max_folders
    assert len(superseded_dirs) == 8 and not superseded_dirs & scanned_dirs


def test_replaying_append_after_compaction_is_idempotent(spark, out, rows):
    table = VersionedTable(spark, out, SCHEMA)
    table.append(rows(("a", 1)), 1)
    table.append(rows(("a", 2)), 2)
    table.compact()
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1
    table.append(rows(("a", 2)), 2)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2)]


def test_table_can_be_read_and_compacted_by_path(spark, table, rows):
    with pytest.raises(FileNotFoundError):
        storage.stored_table(spark, table.path)
    table.upsert(rows(("a", 0)), 1)
    table.upsert(rows(("a", 1), ("b", 1)), 1)
    table.upsert(rows(("a", 2)), 2)
    table.upsert(rows(), 3)
    assert collect_sorted_rows(storage.stored_table(spark, table.path)) == [
        ("a", 2),
        ("b", 1),
    ]

    superseded_df = storage.compact_stored_table(spark, table.path)

    assert collect_sorted_rows(superseded_df) == [
        (f"{table.path}/000000001-000-changes",)
    ]
    assert VersionedTable.open(spark, table.path).key == ["name"]
    assert collect_sorted_rows(storage.stored_table(spark, table.path)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_read_scans_few_directories_after_many_appends(spark, out, monkeypatch):
    # Only the directory layout matters here, so skip writing data files.
    original_write = VersionedTable._write
    monkeypatch.setattr(
        VersionedTable,
        "_write",
        lambda self, _, *args: original_write(self, None, *args),
    )
    table = VersionedTable(spark, out, SCHEMA)
    empty_df = create_local_df(spark, [], SCHEMA)
    for version in range(1, 201):
        table.append(empty_df, version)
    assert [Path(path).name for path in table.parquet_paths()] == [
        "000000064-002-since1",
        "000000128-002-since65",
        "000000192-002-since129",
        "000000200-001-since193",
    ]


def test_merging_directories_does_not_duplicate_replayed_batches(
    spark, out, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_FOLDERS", 2)
    table = VersionedTable(spark, out, SCHEMA, expire=True)
    for version in (1, 2, 2, 3, 4, 4, 5):
        table.append(rows(("a", version)), version, batch=version)
    assert collect_sorted_rows(table.read()) == [
        ("a", version) for version in range(1, 6)
    ]
    assert len(table.parquet_paths()) == len(list(Path(out).iterdir())) == 2
    assert (table.notes(), table.notes(before=5)) == ({"batch": 5}, {"batch": 4})


def test_deleted_keys_are_absent_until_reinserted(table, rows):
    table.upsert(rows(("a", 1), ("b", 1), (None, 1)), 1, removed=rows(("z", 0)))
    table.upsert(rows(), 2, removed=rows(("a", 0), (None, 0)))
    assert collect_sorted_rows(table.read()) == [("b", 1)]
    assert collect_sorted_rows(table.look_up(rows(("a", 0), (None, 0)), before=2)) == [
        ("a", 1),
        (None, 1),
    ]
    assert collect_sorted_rows(table.look_up(rows(("a", 0), ("b", 0)), before=3)) == [
        ("b", 1)
    ]
    table.upsert(rows(("a", 3)), 3)
    table.upsert(rows(("c", 4)), 4, removed=rows(("b", 0)))
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 4)]


def test_expiry_retains_versions_written_by_other_runs(spark, out, rows):
    VersionedTable(spark, out, SCHEMA).replace(rows(("a", 0)))
    table = VersionedTable(spark, out, SCHEMA, expire=True)
    for total in range(1, 5):
        table.replace(rows(("a", total)))
    assert sorted(int(version_dir.name[:9]) for version_dir in Path(out).iterdir()) == [
        0,
        3,
        4,
    ]


def test_writing_an_earlier_version_raises(table, rows):
    table.upsert(rows(("a", 1)), 2)
    with pytest.raises(ValueError):
        table.upsert(rows(("a", 1)), 1)


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def get_input_files(df):
        return [Path(path.removeprefix("file:")) for path in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        scoped_files = get_input_files(materialize(spark.range(2))) + get_input_files(
            thread_df
        )
        assert all(path.exists() for path in scoped_files)

    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
