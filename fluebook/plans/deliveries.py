"""Incoming deliveries: deduplication, upserts, reload diffs and revision analysis."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fluebook.functions.cells import to_year
from fluebook.functions.instants import timestamp_literal
from fluebook.operators.cleaning import standing_rows
from fluebook.operators.dedupe import keep_latest_report, line_chunk, report_precedence
from fluebook.operators.parsing import TONNES_PER_UNIT, normalize_units
from fluebook.operators.skew import salted_join
from fluebook.operators.validation import EMISSION_CONTRACT, get_contract
from fluebook.sources.scratch import materialize
from fluebook.tables import REPORT_KEY


def parse_and_deduplicate_feed(
    name: str, feed: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Parse a feed and deduplicate it by key. Rejected rows never supersede valid ones."""
    contract = get_contract(name)
    valid = contract.loadable(feed, observation).select(
        *contract.types, "line_no", "source_file"
    )
    return standing_rows(name, valid)


def with_lineage(
    df: DataFrame, run_at: datetime, source_file: str | None = None
) -> DataFrame:
    """Add load time and source file columns. ``source_file`` defaults to each row's own value."""
    source_col = col("source_file") if source_file is None else lit(source_file)
    return df.withColumns(
        {"_loaded_at": timestamp_literal(run_at), "_source_file": source_col}
    )


def reload_diff(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """List reports that a full reload would change: ``added``, ``removed``, ``restated``, ``redated``."""
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(_differs("verified_tonnes"), "restated")
        .when(_differs("reporting_date"), "redated")
    )
    return (
        _join_stored_and_delivered(
            stored, delivered, ["verified_tonnes", "reporting_date"]
        )
        .withColumn("difference", change_type)
        .filter("difference IS NOT NULL")
        .selectExpr(
            *REPORT_KEY,
            "difference",
            "old.verified_tonnes AS old_tonnes",
            "new.verified_tonnes AS new_tonnes",
            "old.reporting_date AS old_date",
            "new.reporting_date AS new_date",
        )
    )


def merge_reports(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert delivered reports into the stored ones, recording the ``action`` taken on each.

    A delivered report with a date is ``stale``, and ignored, if the stored date is later or null.
    The other actions are ``inserted``, ``updated``, ``unchanged`` and ``untouched``.
    """
    value_cols = [name for name in stored.columns if name not in REPORT_KEY]
    is_stale = expr(
        "new.reporting_date IS NOT NULL "
        "AND (old.reporting_date IS NULL OR old.reporting_date > new.reporting_date)"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .when(is_stale, "stale")
        .when(_differs("verified_tonnes") | _differs("reporting_date"), "updated")
        .otherwise("unchanged")
    )
    return (
        _join_stored_and_delivered(stored, delivered, value_cols)
        .withColumn("action", action)
        .withColumn("kept", expr("if(action IN ('inserted', 'updated'), new, old)"))
        .select(*REPORT_KEY, "kept.*", "action")
    )


def unit_impact(feed: DataFrame) -> DataFrame:
    """Compute how much a load understates the latest reports, per year and reported ``unit``.

    A load treats every amount as tonnes, so a report in kilotonnes is too low by a factor of 1,000.
    """
    valid = EMISSION_CONTRACT.loadable(feed).select(
        *EMISSION_CONTRACT.types, "line_no", "unit"
    )
    reports = keep_latest_report(valid).selectExpr("*", "verified_tonnes AS converted")
    converted = normalize_units(
        reports.withColumn("stated", col("unit")), "converted", "stated"
    )
    is_known_unit = coalesce(col("unit").isin(*TONNES_PER_UNIT), lit(False))
    return converted.groupBy("year", "unit", is_known_unit.alias("unit_known")).agg(
        count("*").alias("report_count"),
        F.sum("verified_tonnes").alias("loaded_tonnes"),
        F.sum("converted").alias("converted_tonnes"),
        expr("sum(converted - verified_tonnes)").alias("understated_tonnes"),
    )


def report_revisions(feed: DataFrame, lines_per_chunk: int | None = None) -> DataFrame:
    """Summarize each resubmitted report: submission count, late arrivals and net change in tonnes.

    A submission is late if an earlier line with the same key has a later date. The running maximum
    date is computed within line chunks and then across them, so a hot key is never sorted by a
    single task. The chunk size defaults to the square root of the number of submissions, which
    balances the two steps.
    """
    reports = _filter_duplicate_keys(feed)
    chunk = line_chunk(lines_per_chunk or math.isqrt(reports.count()) + 1)
    reports = reports.withColumn("chunk", chunk)
    chunk_key = [*REPORT_KEY, "chunk"]
    chunk_window = Window.partitionBy(*REPORT_KEY).orderBy("chunk")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max_dates = (
        reports.groupBy(*chunk_key)
        .agg(F.max("reporting_date").alias("newest"))
        .select(
            *chunk_key,
            F.max("newest").over(preceding_window).alias("newest_before_chunk"),
        )
    )
    line_window = Window.partitionBy(*chunk_key).orderBy("line_no")
    running_max_date = greatest(
        F.max("reporting_date").over(line_window), "newest_before_chunk"
    )
    summary = (
        reports.join(prior_max_dates, chunk_key)
        .withColumn("late", col("reporting_date") < running_max_date)
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("report_count"),
            count_distinct("verified_tonnes").alias("distinct_amounts"),
            count_if("late").alias("late_count"),
            min_by("verified_tonnes", "line_no").alias("first_tonnes"),
            max_by("verified_tonnes", report_precedence()).alias("final_tonnes"),
        )
        .filter("report_count > 1")
    )
    return summary.withColumn("revision_tonnes", expr("final_tonnes - first_tonnes"))


def _filter_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Return valid rows whose key is duplicated in the feed, without fully parsing the rest."""
    keyed = feed.withColumn("year", to_year("year"))
    duplicates = materialize(keyed.groupBy(*REPORT_KEY).count().filter("count > 1"))
    reports = EMISSION_CONTRACT.loadable(
        salted_join(
            keyed,
            duplicates,
            REPORT_KEY,
            "semi",
            spread_by=["line_no"],
            counts=duplicates,
        )
    )
    return materialize(reports.select(*EMISSION_CONTRACT.types, "line_no"))


def _join_stored_and_delivered(
    stored: DataFrame, delivered: DataFrame, value_cols: list[str]
) -> DataFrame:
    old = stored.select(*REPORT_KEY, struct(*value_cols).alias("old"))
    new = delivered.select(*REPORT_KEY, struct(*value_cols).alias("new"))
    return old.join(new, REPORT_KEY, "full")


def _differs(column: str) -> Column:
    return expr(f"old.{column} IS DISTINCT FROM new.{column}")
