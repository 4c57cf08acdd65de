"""Test that a batch of a few installations (all years) reads and rewrites only their buckets."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fluebook.jobs.changes import IncrementalMart
from fluebook.sources.buckets import (
    BUCKET,
    BUCKET_COUNT_SETTING,
    BatchScope,
    bucketed_table,
    with_bucket,
)
from fluebook.sources.dataset import Dataset
from fluebook.sources.warehouse import Warehouse
from fluebook.streaming import change_log, register, reports
from tests.event_log import measured
from tests.helpers import collect_sorted_rows


def sectors(changes, warehouse, data):
    mart = IncrementalMart.of_sectors(
        warehouse, data["emissions"], data["installations"]
    )
    return lambda: change_log.maintain_mart(changes, mart)


def compliance(emissions, allowances, warehouse, data):
    return lambda: reports.match_compliance(emissions, allowances, warehouse)


def extracts(arriving, warehouse, data):
    return lambda: register.watch_register(arriving, warehouse)


@pytest.mark.parametrize(
    ("job", "inputs", "stored"),
    [
        (sectors, ["emission_changes"], "emissions"),
        (compliance, ["emission_feed", "allowance_feed"], "emission_feed"),
        (extracts, ["installation_extracts"], "installation_extracts"),
    ],
)
def test_small_batch_reads_and_rewrites_only_affected_buckets(
    spark, data_root, tmp_path, job, inputs, stored
):
    data = Dataset(spark, str(data_root / "sf0.01"))
    landing = Dataset(spark, str(tmp_path / "in"))
    root = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(root))
    for name in inputs:
        data[name].write.parquet(landing.path(name))
    start_query = job(*map(landing.stream, inputs), warehouse, data)
    start_query().awaitTermination()

    row_counts = (
        data[inputs[0]]
        .groupBy("installation_id")
        .count()
        .filter("count BETWEEN 5 AND 40")
    )
    installation_ids = [
        key
        for key, _ in collect_sorted_rows(row_counts)
        if re.fullmatch(r"EU\d{6}", key or "")
    ][:2]
    for name in inputs:
        batch = data[name].filter(col("installation_id").isin(installation_ids))
        batch.write.mode("append").parquet(landing.path(name))
    files_before = set(root.rglob("*.parquet"))
    with measured(spark, tmp_path) as metrics:
        start_query().awaitTermination()

    written_dirs = {
        file.parent.name for file in set(root.rglob("*.parquet")) - files_before
    }
    expected_partitions = {
        f"{BUCKET}={bucket}"
        for (bucket,) in collect_sorted_rows(with_bucket(warehouse, batch), BUCKET)
    }
    assert {name for name in written_dirs if "=" in name} == expected_partitions
    # Exclude summary rows: a mart reads every bucket's summary, each bounded by its cell count.
    unused_dirs = tuple(warehouse.unused_folders())
    summary_files = root.glob("state/*_for_mart*/**/*.parquet")
    published_files = (
        file for file in summary_files if not f"file:{file}".startswith(unused_dirs)
    )
    summary_row_count = sum(pq.read_metadata(file).num_rows for file in published_files)
    assert 0 < metrics.file_rows - summary_row_count < 0.4 * data[stored].count()


def test_bucket_scan_skips_parquet_pages_of_other_installations(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_COUNT_SETTING, "1")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    key_columns = ["installation_id"]
    table = bucketed_table("state", "ids", {"installation_id": "string"}, key_columns)

    def create_ids_df(step: int):
        range_df = session.range(100_000, 300_000, step)
        return with_bucket(
            warehouse, range_df.selectExpr("string(id) AS installation_id")
        )

    warehouse.replace(table, create_ids_df(1))
    scope = BatchScope(
        warehouse, key_columns, warehouse.stage_append(table, create_ids_df(4000))
    )
    with measured(session, tmp_path) as metrics:
        assert len(collect_sorted_rows(scope.read(table))) == 50
    assert metrics.file_rows < 20_000


def test_warehouse_keeps_initial_bucket_count(spark, tmp_path):
    ids = spark.range(200).selectExpr("string(id) AS installation_id")
    other_session = spark.newSession()
    other_session.conf.set(BUCKET_COUNT_SETTING, "3")
    for session in (other_session, spark):
        bucketed = with_bucket(Warehouse(session, str(tmp_path)), ids)
        assert set(collect_sorted_rows(bucketed, BUCKET)) == {(0,), (1,), (2,)}
