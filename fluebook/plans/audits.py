"""Audits of the stored tables: source freshness, reporting gaps and mart reconciliation."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lag, lit, when

from fluebook.functions.instants import timestamp_literal, seconds_between
from fluebook.operators.combining import union_with_label
from fluebook.operators.series import TOTAL, series_window
from fluebook.plans.marts import installation_totals
from fluebook.tables import INSTALLATION_YEAR_KEY


def source_freshness(
    tables: Mapping[str, DataFrame],
    as_of: datetime,
    warn_after: timedelta = timedelta(days=7),
    error_after: timedelta = timedelta(days=30),
) -> DataFrame:
    """Check the age of each table's latest load: ``pass``, ``warn`` or ``error`` (also if empty)."""
    latest = F.max("_loaded_at").alias("newest_loaded_at")
    loads = union_with_label(
        "table_name", {name: df.agg(latest) for name, df in tables.items()}
    )
    age = seconds_between(col("newest_loaded_at"), timestamp_literal(as_of))
    status = (
        when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return loads.withColumns({"age_seconds": age, "status": status})


def mart_reconciliation(
    emissions: DataFrame, installations: DataFrame, allowances: DataFrame
) -> DataFrame:
    """Break down each year's raw tonnes by which marts include them.

    ``unknown_installation`` is excluded from every mart, ``no_allowance`` is excluded from the
    compliance mart, and ``covered`` is included in all of them.
    """
    totals = emissions.groupBy(*INSTALLATION_YEAR_KEY).agg(
        count("*").alias("reports"), F.sum("verified_tonnes").alias(TOTAL)
    )
    allowance_keys = allowances.selectExpr(
        *INSTALLATION_YEAR_KEY, "true AS has_allowance"
    )
    installation_keys = installations.selectExpr(
        "installation_id", "true AS registered"
    )
    bucket = (
        when(isnull("registered"), "unknown_installation")
        .when(isnull("has_allowance"), "no_allowance")
        .otherwise("covered")
    )
    return (
        totals.join(allowance_keys, INSTALLATION_YEAR_KEY, "left")
        .join(installation_keys, "installation_id", "left")
        .groupBy("year", bucket.alias("bucket"))
        .agg(
            F.sum("reports").alias("row_count"),
            count("*").alias("installation_count"),
            F.sum(TOTAL).alias("verified_tonnes"),
        )
    )


def reporting_gaps(emissions: DataFrame, allowances: DataFrame) -> DataFrame:
    """Find gaps between an installation's reported years, with the allowances allocated in each."""
    window = series_window(["installation_id"])
    gaps = (
        installation_totals(emissions)
        .select(
            "installation_id",
            (lag("year").over(window) + 1).alias("first_missing_year"),
            (col("year") - 1).alias("last_missing_year"),
            expr("last_missing_year - first_missing_year + 1").alias("missing_years"),
            lag(TOTAL).over(window).alias("tonnes_before"),
            col(TOTAL).alias("tonnes_after"),
        )
        .filter("missing_years > 0")
    )
    allocations = allowances.selectExpr(
        "installation_id AS grantee", "year", "allocated_tonnes"
    )
    join_condition = expr(
        "grantee = installation_id AND year BETWEEN first_missing_year AND last_missing_year"
    )
    allocated_in_gap = coalesce(F.sum("allocated_tonnes"), lit(0.0)).alias(
        "allocated_in_gap"
    )
    return (
        gaps.join(allocations, join_condition, "left")
        .groupBy(*gaps.columns)
        .agg(allocated_in_gap)
    )
