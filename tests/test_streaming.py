"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fluebook.jobs.changes import IncrementalMart
from fluebook.plans.rejects import describe_rejects
from fluebook.queries.expected import expand_subqueries, load_expected_sql
from fluebook.sources.buckets import BUCKET
from fluebook.sources.dataset import SCHEMAS, Dataset
from fluebook.sources.warehouse import Warehouse
from fluebook.streaming import change_log, register, rejects, reports
from fluebook.tables import REJECTED_ROWS, SECTOR_MART
from tests.helpers import (
    NOW,
    create_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)


class CrashesAfterPublishing(Warehouse):
    """Warehouse that fails after publishing a batch but before Spark commits, forcing a replay."""

    def publish(self, *staged_writes, marks=None):
        super().publish(*staged_writes, marks=marks)
        raise OSError("made-up crash")


@pytest.fixture
def arrivals(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "arrivals"))


@pytest.fixture
def deliver(tmp_path):
    def write_input_file(source_name, table):
        folder = tmp_path / "arrivals" / f"{source_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"{len(list(folder.iterdir()))}.parquet")

    return write_input_file


@pytest.fixture
def rough_run(spark, warehouse, folders, arrivals, deliver):
    """Run a streaming job on three out-of-order batches, with restarts and one injected crash."""

    def run(start_query, *source_names):
        def process_available(target_warehouse):
            start_query(
                *map(arrivals.stream, source_names), target_warehouse
            ).awaitTermination()

        for batch_index in range(3):
            for source_name in source_names:
                table = pq.read_table(f"{folders['awkward']}/{source_name}.parquet")
                deliver(
                    source_name, table.take(list(range(batch_index, table.num_rows, 3)))
                )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    process_available(
                        CrashesAfterPublishing(spark, warehouse.folder.path)
                    )
            else:
                process_available(warehouse)

    return run


@pytest.fixture
def expected(folders):
    return lambda query_name: run_sql(folders["awkward"], load_expected_sql(query_name))


def test_report_ingest(rough_run, warehouse, expected, folders):
    rough_run(
        lambda *args: reports.ingest_reports(*args, clock=lambda: NOW), "emission_feed"
    )
    assert_tables_equal(
        reports.INGESTED_REPORTS.read(warehouse), expected("ingested_reports")
    )
    reports.INGESTED_REPORTS.expose(warehouse)
    qualified_name = f"{warehouse.catalog.namespace('staging')}.ingested_reports"
    assert_tables_equal(
        warehouse.spark.table(qualified_name), expected("ingested_reports")
    )
    rejects_sql = expand_subqueries(
        "SELECT * FROM ${unloadable_rows} WHERE source_table = 'raw.emissions'"
    )
    rejects_df = describe_rejects(warehouse.read(REJECTED_ROWS)).drop(
        "payload", "error"
    )
    assert_tables_equal(rejects_df, run_sql(folders["awkward"], rejects_sql))


def test_compliance_match(rough_run, warehouse, expected):
    rough_run(reports.match_compliance, "emission_feed", "allowance_feed")
    shortfalls_df = warehouse.read(reports.SHORTFALLS).drop(BUCKET)
    assert_tables_equal(shortfalls_df, expected("delivered_shortfalls"))


def test_change_lag(rough_run, warehouse, expected):
    rough_run(change_log.monitor_lag, "emission_changes")
    assert_tables_equal(warehouse.read(change_log.CHANGE_LAG), expected("change_lag"))


def test_correction_sessions(rough_run, warehouse, expected):
    rough_run(change_log.track_sessions, "emission_changes")
    sessions_df = warehouse.read(change_log.CORRECTION_SESSIONS).drop("end_week")
    assert_tables_equal(sessions_df, expected("correction_sessions"))


def test_register_changes(rough_run, warehouse, expected):
    rough_run(register.watch_register, "installation_extracts")
    changes_df = warehouse.read(register.REGISTER_CHANGES).drop(BUCKET)
    assert_tables_equal(changes_df, expected("register_changes"))


def test_reject_monitor(rough_run, warehouse, expected):
    rough_run(rejects.monitor_rejects, "rejected_rows")
    assert_tables_equal(
        warehouse.read(rejects.WEEKLY_REJECTS), expected("weekly_rejects")
    )


def test_late_change_merges_sessions_across_partitions(warehouse, arrivals, deliver):
    partition_boundary = datetime(2025, 3, 6, tzinfo=UTC)

    def ingest_and_get_session_sizes(*minute_offsets):
        event_times = {
            n: partition_boundary + timedelta(minutes=n) for n in minute_offsets
        }
        changes = [
            (n, "update", "a", 2020, "x", 1.0, None, ts, ts)
            for n, ts in event_times.items()
        ]
        deliver(
            "emission_changes", create_arrow_table(SCHEMAS["emission_changes"], changes)
        )
        change_log.track_sessions(
            arrivals.stream("emission_changes"), warehouse
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read(change_log.CORRECTION_SESSIONS), "change_count"
        )

    assert ingest_and_get_session_sizes(-20_000, -10, 50) == [(1,), (1,), (1,)]
    old_partitions = warehouse.partitions(change_log.CORRECTION_SESSIONS)[:1]
    old_files = warehouse.read(
        change_log.CORRECTION_SESSIONS, old_partitions
    ).inputFiles()
    assert (
        ingest_and_get_session_sizes(20)
        == ingest_and_get_session_sizes(20)
        == [(1,), (3,)]
    )
    assert (
        warehouse.read(change_log.CORRECTION_SESSIONS, old_partitions).inputFiles()
        == old_files
    )


def test_restart_without_checkpoint_raises(spark, warehouse, folders):
    warehouse.publish(marks={"last_batch_of_monitor_rejects": 3})
    with pytest.raises(RuntimeError, match="checkpoint"):
        rejects.monitor_rejects(
            Dataset(spark, folders["empty"]).stream("rejected_rows"), warehouse
        )
