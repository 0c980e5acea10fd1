"""Test that table writes are atomic and batch appends are idempotent."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import collect_multiset, with_failing_task
from tillroll.errors import (
    JobError,
    MissingTableError,
    SchemaDriftError,
    TableWriteError,
)
from tillroll.sources import scratch, table as table_module
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.table import NO_BATCH, Table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [b] {c}*" / "sales"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "month date, n int")


def test_missing_table_error_includes_table_name(table):
    assert not table.exists() and table.last_batch() == NO_BATCH
    with pytest.raises(MissingTableError, match="sales"):
        table.read()


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(spark, table, rows):
    table.replace(rows((JANUARY, 1)))
    snapshot_df = table.read()
    table.replace(spark.createDataFrame([("x",)], ["odd.name"]))
    assert table.read().columns == ["odd.name"] and table.read().collect() == [("x",)]
    assert snapshot_df.collect() == [(JANUARY, 1)]


def test_failed_write_is_not_visible_and_active_data_is_not_listed_as_unused(
    table, rows
):
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(TableWriteError, match="sales"):
        table.replace(with_failing_task(rows((FEBRUARY, 2))))
    assert table.read().collect() == [(JANUARY, 1)]
    [active_dir] = {Path(path).parent.name for path in table.read().inputFiles()}
    assert active_dir not in {Path(path).name for path in table.unused_paths()}


def test_refresh_preserves_schema(table, rows):
    table.create("n bigint, month date")
    table.create("other string")
    table.refresh(rows((JANUARY, 1)))
    assert table.read().dtypes == [("n", "bigint"), ("month", "date")]
    with pytest.raises(SchemaDriftError, match="extra"):
        table.refresh(rows((JANUARY, 1)).withColumn("extra", lit(1)))


def test_refresh_overwrites_only_specified_partitions(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (None, 3)), partition_by="month")
    january_files = table.read([JANUARY]).inputFiles()
    table.refresh(rows((FEBRUARY, 20)), [FEBRUARY, None])
    assert collect_multiset(table.read()) == {(JANUARY, 1): 1, (FEBRUARY, 20): 1}
    assert table.read([JANUARY]).inputFiles() == january_files
    unused_names = sorted(Path(path).name for path in table.unused_paths())
    assert unused_names == [
        "0000000001.json",
        "month=2024-02-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_duplicate_batch_is_skipped(table, rows):
    table.create("month date, n int", "month")
    for batch, month in [(0, JANUARY), (1, None), (1, None), (0, JANUARY)]:
        table.append(rows((month, batch)), batch=batch)
    assert collect_multiset(table.read()) == {(JANUARY, 0): 1, (None, 1): 1}
    assert table.last_batch() == 1 and table.partitions([1]) == {None}
    assert table.read(batches=[0]).collect() == [(JANUARY, 0)]


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compaction_preserves_all_rows_and_last_batch(
    table, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(table_module, "MOST_SMALL_FOLDERS", 2)
    table.create("month date, n int", partition_by)
    for batch in range(4):
        table.append(rows((None, batch), (None, batch)).coalesce(1), batch=batch)
    rows_before = collect_multiset(table.read())
    table.compact()
    assert (
        collect_multiset(table.read()) == rows_before
        and len(table.read().inputFiles()) == 2
    )
    assert table.last_batch() == 3 and collect_multiset(table.read(batches=[3])) == {
        (None, 3): 2
    }


def test_compaction_skips_large_folders_and_unfragmented_partitions(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_SMALL_FOLDERS", 1)
    table.create("month date, n int", "month")
    for batch, month in enumerate([JANUARY, FEBRUARY, FEBRUARY, FEBRUARY]):
        table.append(rows((month, batch)), batch=batch)
    all_files = set(table.read().inputFiles())
    january_files = table.read([JANUARY]).inputFiles()
    with monkeypatch.context() as patch:
        patch.setattr(table_module, "_SMALL_FOLDER_BYTES", 10)
        table.compact()
    assert set(table.read().inputFiles()) == all_files
    table.compact()
    assert table.read([JANUARY]).inputFiles() == january_files
    assert len(table.read([FEBRUARY]).inputFiles()) == 2


def test_commit_fails_on_concurrent_write_conflict(spark, table, rows):
    table.replace(rows((JANUARY, 1)))

    def commit_concurrent_write(name, written_df):
        Table(spark, table.path).replace(rows((JANUARY, 2)))

    with pytest.raises(JobError, match="another writer"):
        table.replace(rows((JANUARY, 3)), audit=commit_concurrent_write)
    assert table.read().collect() == [(JANUARY, 2)]


def test_layer_rejects_path_traversal_and_invalid_table_names(store):
    for name in ("../other", "_versions", ""):
        with pytest.raises(ValueError):
            store.table("raw", name)


def test_materialize_writes_to_scratch_dir(spark):
    [path] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_scratch_dir(spark).removeprefix("file:") in path


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _: False)
    monkeypatch.setattr(
        scratch, "SHARED_FOLDER_SETTING", "spark.tillroll.unsetInThisTest"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(JobError, match="all executors share"):
        scratch.get_scratch_dir(spark)


def test_versions_are_listed_once_regardless_of_version_count(
    spark, tmp_path, monkeypatch
):
    writer = Table(spark, str(tmp_path)).create("id long")
    first_manifest = (tmp_path / "_versions" / "0000000001.json").read_text()
    for version in range(2, 1_001):
        manifest = json.dumps({**json.loads(first_manifest), "number": version})
        (tmp_path / "_versions" / f"{version:010d}.json").write_text(manifest)
    list_calls = []
    original_names = HadoopFileSystem.names
    monkeypatch.setattr(
        HadoopFileSystem,
        "names",
        lambda *args: list_calls.append(args) or original_names(*args),
    )

    reader = Table(spark, str(tmp_path))
    for batch in range(3):
        writer.append(spark.range(2), batch=batch)
        writer.compact()
        assert (reader.last_batch(), reader.read().count()) == (batch, 2 * batch + 2)
    assert len(list_calls) == 1
