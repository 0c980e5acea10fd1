"""Test loads into regular catalog tables, including tables created outside tillroll."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.support import with_failing_task
from tests.test_cli import run_cli
from tillroll.errors import TableError, TableWriteError
from tillroll.jobs.reload import CHANGES_PROPERTY, reload_tables
from tillroll.sources.base import Frames
from tillroll.sources.catalog import Catalog, CatalogTable, Layout


@pytest.fixture
def database(spark):
    """Create a database with a single-row `orders` table defined directly in SQL."""
    raw_db = Catalog.for_trial(spark).layer("raw")
    raw_db.create()
    spark.sql(
        f"CREATE TABLE {raw_db.name}.orders (id bigint) USING parquet"
        " COMMENT 'Sales\\' own' TBLPROPERTIES ('team' = 'sales')"
    )
    spark.sql(f"INSERT INTO {raw_db.name}.orders VALUES (-1)")
    return raw_db


def read_published_rows(database, table_name="orders"):
    reader_session = database.spark.newSession()
    return sorted(
        map(tuple, reader_session.table(f"{database.name}.{table_name}").collect())
    )


@pytest.mark.parametrize("column", ["id", "order_id"])
def test_load_preserves_table_metadata_and_keeps_rows_on_failure(
    spark, database, column
):
    df = spark.range(2).toDF(column)
    with pytest.raises(TableWriteError, match="orders"):
        database.load("orders", with_failing_task(df))
    assert read_published_rows(database) == [(-1,)] and database.unused_tables() == []

    database.load("orders", df)
    table = spark.catalog.getTable(f"{database.name}.orders")
    assert read_published_rows(database) == [(0,), (1,)] and database.tables() == [
        "orders"
    ]
    assert table.tableType != "VIEW" and table.description == "Sales' own"
    assert database.table("orders").definition().properties["team"] == "sales"


def test_load_with_unchanged_schema_skips_rename_and_lists_old_files(
    spark, database, monkeypatch
):
    monkeypatch.delattr(CatalogTable, "_rename")
    pre_load_df = spark.newSession().table(f"{database.name}.orders")
    for row_count in (5, 3):
        database.load("orders", spark.range(row_count))
    assert len(read_published_rows(database)) == database.read("orders").count() == 3
    assert pre_load_df.collect() == [(-1,)]
    assert sorted(
        spark.read.parquet(path).count() for path in database.unused_paths()
    ) == [1, 5]


@pytest.mark.parametrize(
    "fault", [AnalysisException("made-up refusal"), KeyboardInterrupt()]
)
def test_swap_interrupted_between_renames_is_rolled_back_or_completed(
    spark, database, monkeypatch, fault
):
    original_rename = CatalogTable._rename

    def failing_rename(table, *args):
        if "__new_" in table.name:
            raise fault
        original_rename(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        (TableWriteError, KeyboardInterrupt)
    ):
        patch.setattr(CatalogTable, "_rename", failing_rename)
        database.load("orders", spark.range(1).toDF("order_id"))
    database.table("orders").create("unused int")
    assert read_published_rows(database) == [
        (0 if isinstance(fault, KeyboardInterrupt) else -1,)
    ]


def test_partitioning_is_preserved_while_partition_column_exists(spark, database):
    table = database.table("daily")
    spark.sql(
        f"CREATE TABLE {table.identifier} (id long) USING parquet PARTITIONED BY (day long)"
    )
    spark.sql(f"INSERT INTO {table.identifier} VALUES (9, 9)")
    table.refresh(spark.range(3).selectExpr("id % 2 AS day", "id"))
    assert read_published_rows(database, "daily") == [(0, 0), (1, 1), (2, 0)]
    assert table.definition().layout == Layout(partition_by=("day",))
    table.replace(spark.range(1))
    assert table.definition().layout == Layout()


def test_reload_widens_char_and_varchar_and_preserves_column_comments(spark, database):
    columns_ddl = "code char(5) COMMENT 'As printed', name varchar(2)"
    spark.sql(f"CREATE TABLE {database.name}.items ({columns_ddl}) USING parquet")
    df = spark.sql("SELECT 'a' AS code, 'longer' AS name")
    report_df = reload_tables(Frames({"items": df}), database)
    assert read_published_rows(database, "items") == [("a", "longer")]
    changes = [(row.change, row.old_type) for row in report_df.collect()]
    assert changes == [("retyped", "char(5)"), ("retyped", "varchar(2)")]
    assert database.table("items").definition().comments == {"code": "As printed"}


@pytest.mark.parametrize(
    "claim",
    [
        "OPTIONS (pathGlobFilter '*.old')",
        "CLUSTERED BY (id) SORTED BY (rank) INTO 2 BUCKETS",
    ],
)
def test_replace_drops_metadata_that_does_not_apply_to_new_files(
    spark, database, claim
):
    table = database.table("ranks")
    spark.sql(
        f"CREATE TABLE {table.identifier} (id long, rank long) USING parquet {claim}"
    )
    table.replace(spark.range(2).selectExpr("id", "-id AS rank"))
    assert read_published_rows(database, "ranks") == [(0, 0), (1, -1)]
    assert "rank" not in table.definition().sorted_by


def test_replacing_table_with_view_keeps_backup_table(spark, database):
    with pytest.raises(AnalysisException):
        database.table("orders").show("SELECT no_such_column")
    assert read_published_rows(database) == [(-1,)]
    for value in (7, 8):
        database.table("orders").show(f"SELECT {value} AS id")
        assert read_published_rows(database) == [(value,)]
    assert [
        read_published_rows(database, name) for name in database.unused_tables()
    ] == [[(-1,)]]


@pytest.fixture
def regions(spark, database):
    """Create a table partitioned by region in SQL, with null and special-character partitions."""
    table = database.table("regions")
    table_ddl = "(id int) USING parquet PARTITIONED BY (region string)"
    spark.sql(f"CREATE TABLE {table.identifier} {table_ddl}")
    spark.sql(
        f"INSERT INTO {table.identifier} VALUES (1, 'a/b=5%'), (2, 'c'), (3, 'z'), (4, NULL)"
    )
    return table


def create_regions_df(spark, values):
    return spark.sql(f"FROM VALUES {values} AS given(id, region)")


def test_refresh_where_replaces_adds_and_clears_only_matching_partitions(
    spark, database, regions
):
    original_files = set(regions.read().inputFiles())
    region = col("region")
    df = create_regions_df(spark, "(5, 'a/b=5%'), (6, 'd e'), (7, NULL)")
    for _ in range(2):
        assert (
            regions.refresh_where(df, (region < "z") | region.isNull()).rows_landed == 3
        )
        assert read_published_rows(database, "regions") == [
            (3, "z"),
            (5, "a/b=5%"),
            (6, "d e"),
            (7, None),
        ]
    assert (
        len(original_files & set(regions.read().inputFiles())) == 1
        and database.unused_tables() == []
    )
    [superseded_path] = database.unused_paths()
    assert not any(
        f"/{Path(superseded_path).name}/" in file
        for file in regions.read().inputFiles()
    )


def test_rejected_partition_overwrite_leaves_table_unchanged(spark, database, regions):
    rows_before = read_published_rows(database, "regions")
    predicate = col("region") == "c"
    df = create_regions_df(spark, "(5, 'c')")
    with pytest.raises(TableError, match="region=z lie outside"):
        regions.refresh_where(create_regions_df(spark, "(5, 'c'), (6, 'z')"), predicate)
    with pytest.raises(TableWriteError):
        regions.refresh_where(with_failing_task(df), predicate)
    with pytest.raises(TableWriteError):
        regions.refresh_where(df, col("id") == 5)
    with pytest.raises(TableWriteError, match="cannot hold empty text"):
        regions.refresh(create_regions_df(spark, "(5, '')"))
    with pytest.raises(TableError, match="only a partitioned table"):
        database.table("orders").refresh_where(spark.range(1), lit(True))
    assert (
        read_published_rows(database, "regions") == rows_before
        and database.unused_tables() == []
    )


def test_interrupted_overwrite_is_atomic_per_partition(
    spark, database, regions, monkeypatch
):
    df = create_regions_df(spark, "(5, 'c'), (6, 'z')")
    predicate = col("region") >= "c"
    original_alter = CatalogTable._alter

    def interrupting_alter(table, clause):
        if "'z'" in clause:
            raise KeyboardInterrupt
        original_alter(table, clause)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "_alter", interrupting_alter)
        regions.refresh_where(df, predicate)
    assert [row_id for row_id, _ in read_published_rows(database, "regions")] == [
        1,
        3,
        4,
        5,
    ]
    assert database.unused_paths() == []
    regions.refresh_where(df, predicate)
    assert [row_id for row_id, _ in read_published_rows(database, "regions")] == [
        1,
        4,
        5,
        6,
    ]


def test_reload_reports_schema_changes_per_column(spark, database, caplog):
    spark.sql(
        f"CREATE TABLE {database.name}.items (ID int, name string, old date) USING parquet"
    )
    schema = "new double, name string, id long"
    df = spark.createDataFrame([(None, "a", 1), (1.5, None, 2)], schema)
    report_df = reload_tables(Frames({"items": df}), database)
    assert [row[1:] for row in report_df.collect()] == [
        ("new", "added", None, "double", 1, 1, 2, "table"),
        ("name", "kept", "string", "string", 2, 1, 2, "table"),
        ("id", "retyped", "int", "bigint", 3, 0, 2, "table"),
        ("old", "dropped", "date", None, None, None, 2, "table"),
    ]
    change_summary = database.table("items").definition().properties[CHANGES_PROPERTY]
    assert (
        change_summary == "new added, id retyped, old dropped"
        and change_summary in caplog.text
    )
    assert read_published_rows(database) == [(-1,)]


def test_reload_command_requires_catalog_target(spark, database, odd, tmp_path):
    reload_args = ("reload", "--source", odd, "--only", "products", "--target")
    assert (
        run_cli(*reload_args, f"catalog:{database.name}") == 0
        and run_cli(*reload_args, tmp_path) == 1
    )
    assert database.tables() == ["orders", "products"]


def test_swaps_layouts_and_load_numbers_work_with_hive_metastore(tmp_path):
    command = [sys.executable, "-m", "tests.hive_session", str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-4_000:]
