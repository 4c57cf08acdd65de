"""Point-in-time attribution of emissions to each installation's sector and country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    struct,
    when,
)

from fluebook.functions.instants import utc_year
from fluebook.operators.series import TOTAL
from fluebook.plans.marts import installation_totals


def register_periods(extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity periods for each installation's sector and country.

    A period runs from ``from_year`` (inclusive) to ``until_year`` (exclusive); null is unbounded,
    so every year falls into exactly one. The last extract in a year determines its classification.
    ``superseded`` is true if the latest extract overall classifies the installation differently.
    """
    window = Window.partitionBy("installation_id").orderBy("extracted_at")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    classification = struct("sector", "country_code")
    changes = (
        extracts.select("installation_id", "extracted_at", "sector", "country_code")
        .distinct()
        .withColumn("before", lag(classification).over(window))
        .filter(~classification.eqNullSafe(col("before")))
    )
    year = utc_year(col("extracted_at"))
    return changes.select(
        "installation_id",
        "sector",
        "country_code",
        when(isnotnull("before"), year).alias("from_year"),
        lead(year).over(window).alias("until_year"),
        (classification != last(classification).over(full_window)).alias("superseded"),
    )


def emissions_as_registered(emissions: DataFrame, extracts: DataFrame) -> DataFrame:
    """Sum annual emissions by point-in-time sector and country, with tonnes since reclassified."""
    return (
        installation_totals(emissions)
        .join(register_periods(extracts), "installation_id")
        .filter("from_year IS NULL OR from_year <= year")
        .filter("until_year IS NULL OR year < until_year")
        .groupBy("sector", "country_code", "year")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            count("*").alias("installation_count"),
            expr(f"sum(if(superseded, {TOTAL}, 0))").alias("reclassified_tonnes"),
        )
    )
