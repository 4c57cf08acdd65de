"""Warehouse load and export queries: loads, merges, quarantine, history and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fluebook.jobs import changes, history, load, merge, quarantine, refresh
from fluebook.operators.combining import union_with_label
from fluebook.plans import rejects
from fluebook.plans.deliveries import parse_and_deduplicate_feed
from fluebook.queries import RUN_AT
from fluebook.session import run_in_parallel
from fluebook.sources import csv_export
from fluebook.sources.dataset import Dataset
from fluebook.sources.jdbc import Database
from fluebook.sources.scratch import scratch_folder
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import (
    ALLOWANCES,
    COUNTRY_CODES,
    EMISSIONS,
    INSTALLATIONS,
    LINEAGE_COLUMNS,
    REJECTED_ROWS,
    Table,
)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the delivery and return each table's row count and total tonnes."""
    with Warehouse.temporary_with_names(spark) as warehouse:
        refresh.refresh(warehouse, Dataset(spark, data_dir).delivery(), RUN_AT)
        return refresh.compute_control_totals(warehouse)


def load_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the installation feed and return the raw table."""
    return _load_and_read_table(Dataset(spark, data_dir), INSTALLATIONS)


def load_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the emission feed and return the raw table."""
    return _load_and_read_table(Dataset(spark, data_dir), EMISSIONS)


def load_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allowance feed and return the raw table."""
    return _load_and_read_table(Dataset(spark, data_dir), ALLOWANCES)


def load_archived_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load emissions from the preferred archived copy of each file and return the raw table."""
    archive = Dataset(spark, data_dir)["source_files"]
    warehouse = Warehouse.temporary(spark)
    load.load_archive(warehouse, archive, EMISSIONS.name, RUN_AT, local_only=False)
    return warehouse.read(EMISSIONS)


def constrained_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to write the feeds and lookup table as is and return the violations per constraint."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    write_actions = {
        name: partial(load.try_store_feed, warehouse, name, feed, RUN_AT)
        for name, feed in data.feeds().items()
    }
    lookup = COUNTRY_CODES.name
    write_actions[lookup] = partial(
        load.try_store, warehouse, COUNTRY_CODES, data[lookup]
    )
    reports = run_in_parallel(spark, *write_actions.values())
    return union_with_label(
        "table_name", dict(zip(write_actions, reports, strict=True))
    )


def lineage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append allowance feed rows with new keys to the allowances table and return the table."""
    data = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(data, ALLOWANCES)
    merge.append_new_rows(warehouse, ALLOWANCES.name, data["allowance_feed"], RUN_AT)
    return warehouse.read(ALLOWANCES)


def emissions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the emission feed into the stored emissions and return each row with its action."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merged = merge.upsert_reports(
        warehouse, data["emission_feed"], RUN_AT, data["emissions"]
    )
    return merged.drop(*LINEAGE_COLUMNS)


def backfill_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Backfill one year of emissions from the feed and return a summary of every year."""
    data = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(data, EMISSIONS)
    merge.backfill_year(warehouse, data["emission_feed"], year, RUN_AT)
    by_year = warehouse.read(EMISSIONS).groupBy("year")
    return by_year.agg(
        count("*").alias("row_count"),
        F.sum("verified_tonnes").alias("total_tonnes"),
        F.max("_loaded_at").alias("newest_loaded_at"),
    )


def apply_emission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the stored emissions and return the current rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return changes.apply_changes(
        warehouse, data["emission_changes"], start_from=data["emissions"]
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed rows that cannot be loaded and return the new entries."""
    data = Dataset(spark, data_dir)
    warehouse = _create_seeded_warehouse(data, REJECTED_ROWS)
    new_rejects = quarantine.quarantine_unloadable(warehouse, data.feeds(), RUN_AT)
    return rejects.describe_rejects(new_rejects)


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined emission reports and return those that pass validation."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return quarantine.replay_rejects(
        warehouse, data["rejected_rows"], data["emissions"]
    )


def recent_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent quarantine entries."""
    return rejects.recent_rejects(Dataset(spark, data_dir)["rejected_rows"])


def installation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the register's SCD Type 2 history from all extracts and return one row per version."""
    extracts = Dataset(spark, data_dir)["installation_extracts"]
    return history.update_history(Warehouse.temporary(spark), extracts).drop(
        "version_no"
    )


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history from the stored register, merge in the feed and return all versions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    history.init_history(warehouse, data["installations"])
    register = parse_and_deduplicate_feed(INSTALLATIONS.name, data["installation_feed"])
    versions = history.update_history(warehouse, history.to_extract(register, RUN_AT))
    attributes = [*history.TRACKED_COLUMNS, "latitude", "longitude"]
    return versions.select(
        "installation_id", "version_no", *attributes, "valid_from", "valid_to"
    )


def database_roundtrip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the stored emissions to a database twice and read the table back.

    The target table is ``trial_emissions``. If no database is passed or configured in the
    environment, fall back to an embedded database (local mode only).
    """
    database = database or Database.from_environment() or Database.embedded(spark)
    emissions = Dataset(spark, data_dir)["emissions"]
    table_name = "trial_emissions"
    for _ in range(2):
        database.replace_rows(EMISSIONS, emissions, table_name)
    return database.read(spark, EMISSIONS, table_name)


def country_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export emissions as CSV partitioned by country and read the full export back."""
    data = Dataset(spark, data_dir)
    target = f"{scratch_folder(spark)}/export"
    csv_export.export_by_country(data["emissions"], data["installations"], target)
    return csv_export.read_export(spark, target)


def _load_and_read_table(data: Dataset, table: Table) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark)
    load.load_feeds(warehouse, {table.name: data.feed(table.name)}, RUN_AT)
    return warehouse.read(table)


def _create_seeded_warehouse(data: Dataset, table: Table) -> Warehouse:
    """Create a temporary warehouse seeded with a copy of one stored table."""
    warehouse = Warehouse.temporary(data.spark)
    warehouse.replace(table, data[table.name])
    return warehouse
