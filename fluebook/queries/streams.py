"""Run each streaming job until all input files are processed and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fluebook.jobs.changes import IncrementalMart
from fluebook.queries import RUN_AT
from fluebook.sources.buckets import BUCKET
from fluebook.sources.dataset import Dataset
from fluebook.sources.warehouse import Warehouse
from fluebook.streaming import change_log, register, rejects, reports
from fluebook.tables import SECTOR_MART


def stream_emission_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emission feed and return the current report for each key."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = data.stream("emission_feed")
    reports.ingest_reports(feed, warehouse, clock=lambda: RUN_AT).awaitTermination()
    return reports.INGESTED_REPORTS.read(warehouse)


def stream_compliance_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the emission and allowance feeds and return the allowance surrender shortfalls."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feeds = data.stream("emission_feed"), data.stream("allowance_feed")
    reports.match_compliance(*feeds, warehouse).awaitTermination()
    return warehouse.read(reports.SHORTFALLS).drop(BUCKET)


def stream_sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the updated sector mart."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    mart = IncrementalMart.of_sectors(
        warehouse, data["emissions"], data["installations"]
    )
    change_log.maintain_mart(data.stream("emission_changes"), mart).awaitTermination()
    return warehouse.read(SECTOR_MART)


def stream_change_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change log volume and capture lag in 24-hour windows sliding every six hours."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    change_log.monitor_lag(
        data.stream("emission_changes"), warehouse
    ).awaitTermination()
    return warehouse.read(change_log.CHANGE_LAG)


def stream_correction_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return each installation's correction sessions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    change_log.track_sessions(
        data.stream("emission_changes"), warehouse
    ).awaitTermination()
    return warehouse.read(change_log.CORRECTION_SESSIONS).drop("end_week")


def stream_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the register extracts and return every change of name, country or sector."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    register.watch_register(
        data.stream("installation_extracts"), warehouse
    ).awaitTermination()
    return warehouse.read(register.REGISTER_CHANGES).drop(BUCKET)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantine growth per source table and weekly refresh cycle."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    rejects.monitor_rejects(data.stream("rejected_rows"), warehouse).awaitTermination()
    return warehouse.read(rejects.WEEKLY_REJECTS)
