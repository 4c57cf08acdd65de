"""Installation-level compliance: surrender shortfalls and banked allowances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, when

from fluebook.operators.series import series_window
from fluebook.plans.marts import (
    allowances_with_verified,
    installation_totals,
    join_installations,
)
from fluebook.tables import INSTALLATION_YEAR_KEY, TONNES_TOLERANCE

MEASURES = ["allocated_tonnes", "surrendered_tonnes", "verified_tonnes"]


def installation_compliance(
    allowances: DataFrame, emissions: DataFrame, installations: DataFrame
) -> DataFrame:
    """Compute gap, shortfall and ``status`` per installation-year with allowances or emissions.

    The status is ``no_allowance``, ``no_report``, ``short`` or ``covered``; missing amounts are 0.
    """
    joined = allowances_with_verified(
        allowances, installation_totals(emissions), "full"
    )
    shortfall = col("verified_tonnes") - col("surrendered_tonnes")
    status = (
        when(isnull("allocated_tonnes"), "no_allowance")
        .when(isnull("verified_tonnes"), "no_report")
        .when(shortfall > TONNES_TOLERANCE, "short")
        .otherwise("covered")
    )
    with_status = join_installations(joined, installations).withColumn("status", status)
    return with_status.fillna(0.0, MEASURES).select(
        *INSTALLATION_YEAR_KEY,
        "country_code",
        *MEASURES,
        expr("allocated_tonnes - verified_tonnes").alias("compliance_gap_tonnes"),
        greatest(shortfall, lit(0.0)).alias("shortfall_tonnes"),
        "status",
    )


def find_shortfalls(allowances: DataFrame, emissions: DataFrame) -> DataFrame:
    """Return installation-years present in both inputs that surrendered less than they emitted."""
    joined = allowances_with_verified(
        allowances, installation_totals(emissions), "inner"
    )
    shortfall = col("verified_tonnes") - col("surrendered_tonnes")
    return joined.withColumn("shortfall_tonnes", shortfall).filter(
        shortfall > TONNES_TOLERANCE
    )


def allowance_bank(allowances: DataFrame) -> DataFrame:
    """Carry unused allowances forward; an installation buys whatever its bank cannot cover.

    The yearly recurrence has a closed form: cumulative purchases equal the largest deficit that
    the cumulative net position has reached so far.
    """
    window = series_window(["installation_id"])
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    zero = lit(0.0)
    prior_purchases = greatest(
        -F.min("cumulative_net_tonnes").over(preceding_window), zero
    )
    return (
        allowances.selectExpr(
            *INSTALLATION_YEAR_KEY,
            "allocated_tonnes - surrendered_tonnes AS net_position",
        )
        .withColumn("cumulative_net_tonnes", F.sum("net_position").over(running_window))
        .withColumn("balance", col("cumulative_net_tonnes") + prior_purchases)
        .withColumns(
            {
                "bank_tonnes": greatest(zero, "balance"),
                "bought_tonnes": greatest(zero, -col("balance")),
            }
        )
        .drop("balance")
    )
