"""Queries that read, validate, clean and audit incoming feeds before they are loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluebook.jobs.gate import validate_and_publish_feed
from fluebook.operators import cleaning, dedupe, parsing
from fluebook.operators.combining import union_with_label
from fluebook.operators.validation import (
    ALLOWANCE_CONTRACT,
    EMISSION_CONTRACT,
    INSTALLATION_CONTRACT,
    get_contract,
)
from fluebook.plans import deliveries, estimates
from fluebook.session import run_in_parallel
from fluebook.sources import csv_archive
from fluebook.sources.dataset import FEED_NAMES, Dataset
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import REPORT_KEY


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data records from the archived CSV files, mapping fields by header name."""
    return csv_archive.scan_files(Dataset(spark, data_dir)["source_files"])


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each archived file's live copy, falling back to the local one on download failure."""
    archive_df = Dataset(spark, data_dir)["source_files"]
    selected_copies_df = materialize(
        csv_archive.choose_copies(archive_df, local_only=False)
    )
    csv_archive.warn_of_failed_downloads(selected_copies_df)
    return selected_copies_df


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns in archived files, and flag files that cannot be loaded."""
    return csv_archive.detect_header_drift(Dataset(spark, data_dir)["source_files"])


def validate_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation failures in the installation feed."""
    return INSTALLATION_CONTRACT.failures(Dataset(spark, data_dir)["installation_feed"])


def validate_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation failures in the emission feed."""
    return EMISSION_CONTRACT.failures(Dataset(spark, data_dir)["emission_feed"])


def validate_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation failures in the allowance feed."""
    return ALLOWANCE_CONTRACT.failures(Dataset(spark, data_dir)["allowance_feed"])


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each source file and for each feed overall."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def validate_feed(name: str) -> tuple[str, DataFrame]:
        return (
            name,
            validate_and_publish_feed(warehouse, name, dataset.feed(name)).verdicts,
        )

    results = run_in_parallel(
        spark, *(partial(validate_feed, name) for name in FEED_NAMES)
    )
    return union_with_label("table_name", dict(results))


def fix_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's installation names, repairing any incorrectly decoded as Latin-1."""
    names_df = Dataset(spark, data_dir)["installation_feed"].select("line_no", "name")
    return cleaning.fix_encoding(names_df, "name", flag="repaired")


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the amount of each report in the emission feed to tonnes."""
    feed_df = Dataset(spark, data_dir)["emission_feed"]
    converted_df = parsing.normalize_units(feed_df, "verified_tonnes")
    return converted_df.select("line_no", *REPORT_KEY, "verified_tonnes")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the allowance feed's year and amounts to numbers; unparseable values become null."""
    feed_df = Dataset(spark, data_dir)["allowance_feed"]
    return parsing.coerce_numeric(feed_df, _numeric_columns("allowances"))


def coercion_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, parsed and unparseable values in each numeric feed column."""
    losses_by_feed = {
        FEED_NAMES[name]: parsing.count_coercion_loss(feed_df, _numeric_columns(name))
        for name, feed_df in Dataset(spark, data_dir).feeds().items()
    }
    return union_with_label("table_name", losses_by_feed)


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest emission report per key, comparing and preserving raw values."""
    return dedupe.keep_latest_report(Dataset(spark, data_dir)["emission_feed"])


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last feed row per installation id, comparing and preserving raw values."""
    return dedupe.keep_last(
        Dataset(spark, data_dir)["installation_feed"], ["installation_id"]
    )


def clean_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row per installation, repair names and parse coordinates; no validation."""
    return _read_clean_feed(Dataset(spark, data_dir), "installations")


def clean_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest usable report per installation, year and activity; no validation."""
    return _read_clean_feed(Dataset(spark, data_dir), "emissions")


def clean_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last usable allowance row per installation and year; no validation."""
    return _read_clean_feed(Dataset(spark, data_dir), "allowances")


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each resubmitted report's versions, late arrivals and change in amount."""
    return deliveries.report_revisions(Dataset(spark, data_dir)["emission_feed"])


def unit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tonnes undercounted when a load treats amounts in other units as tonnes."""
    return deliveries.unit_impact(Dataset(spark, data_dir)["emission_feed"])


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the feed against stored emissions: inserts, deletes, and amount or date changes."""
    dataset = Dataset(spark, data_dir)
    incoming_df = deliveries.parse_and_deduplicate_feed(
        "emissions", dataset["emission_feed"]
    )
    return deliveries.reload_diff(dataset["emissions"], incoming_df)


def frequent_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installations that account for more than 0.5% of the emission feed."""
    return estimates.frequent_reporters(Dataset(spark, data_dir)["emission_feed"])


def _read_clean_feed(dataset: Dataset, name: str) -> DataFrame:
    feed_df = dataset.feed(name)
    columns = [
        column for column in get_contract(name).types if column in feed_df.columns
    ]
    return cleaning.clean_feed(name, feed_df.select("line_no", *columns))


def _numeric_columns(name: str) -> list[str]:
    column_types = get_contract(name).types
    return [
        column for column, dtype in column_types.items() if dtype in ("int", "double")
    ]
