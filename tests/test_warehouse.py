from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fluebook.errors import ConflictingWrite
from fluebook.session import run_in_parallel
from fluebook.sources import scratch
from fluebook.sources.upserts import UpsertTable
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import Table
from tests.helpers import with_failing_column, create_df, collect_sorted_rows

UNPARTITIONED_TABLE = Table(
    "mart", "plain", {"year": "int", "amount": "bigint"}, ("year",)
)
PARTITIONED_TABLE = replace(
    UNPARTITIONED_TABLE, name="by_year", partition_column="year"
)
parametrize_layouts = pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(spark, UNPARTITIONED_TABLE.ddl, records)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.folder.path)


@parametrize_layouts
def test_staged_rows_are_invisible_until_published(warehouse, rows, table):
    assert not warehouse.has(table) and warehouse.read(table).columns == [
        "year",
        "amount",
    ]
    old_snapshot_df = warehouse.replace(table, rows((2020, 1)))
    staged_write = warehouse.stage(table, rows((2021, 2), (-1, 3)))
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == [(2020, 1)]

    warehouse.publish(staged_write, marks={"step": 2})
    assert collect_sorted_rows(reopen_warehouse(warehouse).read(table)) == [
        (-1, 3),
        (2021, 2),
    ]
    assert reopen_warehouse(warehouse).mark("step") == 2
    assert collect_sorted_rows(old_snapshot_df) == [(2020, 1)]


@parametrize_layouts
def test_failed_write_preserves_existing_data(warehouse, rows, table):
    warehouse.replace(table, rows((2020, 1)))
    with pytest.raises(Exception, match="made-up task failure"):
        warehouse.replace(table, with_failing_column(warehouse.read(table), "amount"))
    assert collect_sorted_rows(warehouse.read(table)) == [(2020, 1)]


@parametrize_layouts
def test_catalog_table_reflects_appends_and_overwrites(spark, warehouse, rows, table):
    def read_from_catalog():
        return collect_sorted_rows(
            spark.table(warehouse.catalog.name_of(table)), "year", "amount"
        )

    warehouse.replace(table, rows())
    warehouse.expose(table)
    assert warehouse.has(table) and read_from_catalog() == []
    for batch_df in (rows((2020, 1)), rows(), rows((2020, 2), (2021, 3))):
        warehouse.publish(warehouse.stage_append(table, batch_df))
    assert (
        read_from_catalog()
        == collect_sorted_rows(warehouse.read(table))
        == [(2020, 1), (2020, 2), (2021, 3)]
    )
    warehouse.replace(table, warehouse.read(table).filter("amount = 3"))
    assert read_from_catalog() == [(2021, 3)]


def test_catalog_name_collision_between_warehouses_raises(spark, tmp_path, rows):
    warehouse_a, warehouse_b = (
        Warehouse(spark, str(tmp_path / name), "shared_") for name in "ab"
    )
    warehouse_a.replace(UNPARTITIONED_TABLE, rows((2020, 1)))
    warehouse_a.expose(UNPARTITIONED_TABLE)
    warehouse_b.replace(UNPARTITIONED_TABLE, rows((2020, 2)))
    with pytest.raises(ValueError, match="taken"):
        warehouse_b.expose(UNPARTITIONED_TABLE)
    assert collect_sorted_rows(spark.table("shared_mart.plain")) == [(2020, 1)]


def test_partition_overwrite_preserves_other_partition_files(warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, rows((2019, 1), (2020, 2), (2021, 3)))
    original_files = warehouse.read(PARTITIONED_TABLE, [2019]).inputFiles()
    warehouse.publish(
        warehouse.stage(PARTITIONED_TABLE, rows((2020, 9)), partitions=[2020, 2021])
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (2019, 1),
        (2020, 9),
    ]
    assert warehouse.read(PARTITIONED_TABLE, [2019]).inputFiles() == original_files
    assert sorted(Path(f).name for f in warehouse.unused_folders()) == [
        "year=2020",
        "year=2021",
    ]


def test_concurrent_writes_to_different_tables_all_commit(spark, warehouse, rows):
    tables = [replace(UNPARTITIONED_TABLE, name=f"table_{index}") for index in range(4)]
    run_in_parallel(
        spark, *(lambda t=t: warehouse.replace(t, rows((2020, 1))) for t in tables)
    )
    assert all(reopen_warehouse(warehouse).has(table) for table in tables)


def test_overwrite_conflicts_with_concurrent_append_to_same_partition(warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, rows((2019, 1), (2020, 1)))
    stale_write, disjoint_write = (
        warehouse.stage(PARTITIONED_TABLE, rows((year, 2)), [year])
        for year in (2019, 2020)
    )
    other_writer = reopen_warehouse(warehouse)
    other_writer.publish(other_writer.stage_append(PARTITIONED_TABLE, rows((2019, 3))))
    with pytest.raises(ConflictingWrite, match="mart.by_year"):
        warehouse.publish(disjoint_write, stale_write)
    warehouse.publish(disjoint_write)
    assert collect_sorted_rows(other_writer.read(PARTITIONED_TABLE)) == [
        (2019, 1),
        (2019, 3),
        (2020, 2),
    ]


def test_published_manifest_is_never_overwritten(warehouse):
    assert warehouse.folder.create_text("note", "first")
    assert not warehouse.folder.create_text("note", "second")
    assert warehouse.folder.read_text("note") == "first"


def test_upserts_append_and_compact_without_rewriting_base_files(spark, warehouse):
    def sum_amounts(df):
        return df.groupBy("year", "id").agg(F.sum("amount").alias("amount"))

    def upsert(num_keys):
        batch_df = spark.range(num_keys).selectExpr("2020 AS year", "id", "1 AS amount")
        warehouse.publish(*totals.stage(warehouse, batch_df.union(batch_df)))
        return len(warehouse.partitions(totals.table))

    columns = {**PARTITIONED_TABLE.columns, "id": "bigint"}
    totals = UpsertTable(
        replace(PARTITIONED_TABLE, columns=columns), sum_amounts, max_writes=4
    )
    upsert(20_000)
    base_files = set(warehouse.read(totals.table).inputFiles())
    assert [upsert(num_keys) for num_keys in (1, 2, 3, 1, 1)] == [2, 3, 4, 3, 4]
    assert base_files < set(warehouse.read(totals.table).inputFiles())
    amounts = [
        amount
        for _, amount in collect_sorted_rows(totals.read(warehouse), "id", "amount")
    ]
    assert amounts == [12, 6, 4] + [2] * 19_997


def test_scratch_files_are_written_to_shared_checkpoint_dir(spark, rows):
    (scratch_file,) = scratch.materialize(rows((2020, 1)).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
