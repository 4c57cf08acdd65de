"""The four marts: countries, sectors, top emitters and compliance.

All start from one total per installation and year. Aggregating before any join avoids skew: each
task reduces a hot key, such as a carrier with millions of routes, to one row per year. It also
turns every distinct count of installations into a plain count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit

from fluebook.functions.ratios import percent_of
from fluebook.operators.enrich import add_per_capita
from fluebook.operators.ranking import top_per_group
from fluebook.operators.series import TOTAL, series_window
from fluebook.tables import (
    COMPLIANCE_MART,
    COUNTRY_MART,
    INSTALLATION_YEAR_KEY,
    SECTOR_MART,
    TOP_EMITTER_MART,
)

TOP_EMITTER_COUNT = 100


def installation_totals(emissions: DataFrame) -> DataFrame:
    """Sum verified tonnes across all activities, per installation and year."""
    return emissions.groupBy(*INSTALLATION_YEAR_KEY).agg(
        F.sum("verified_tonnes").alias(TOTAL)
    )


def join_installations(
    df: DataFrame, installations: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add ``country_code``, ``sector`` and ``extra_cols``, dropping unregistered installations."""
    attributes = installations.select(
        "installation_id", "country_code", "sector", *extra_cols
    )
    return df.join(attributes, "installation_id")


def registered_totals(emissions: DataFrame, installations: DataFrame) -> DataFrame:
    """Build the marts' ``annual`` input: installation totals with country and sector."""
    return join_installations(installation_totals(emissions), installations)


def totals_by(annual: DataFrame, *group_cols: str) -> DataFrame:
    """Sum tonnes and count reporting installations by ``group_cols`` and year."""
    return annual.groupBy(*group_cols, "year").agg(
        F.sum(TOTAL).alias(TOTAL), count("*").alias("installation_count")
    )


def country_emissions(annual: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Build the country mart: tonnes, installations, tonnes per capita and year-over-year change."""
    return enrich_country_totals(totals_by(annual, "country_code"), country_codes)


def enrich_country_totals(
    country_totals: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Enrich totals per country and year with the remaining country mart columns.

    Rows whose country code is missing from the lookup are kept. The change is relative to the
    country's previous row, even across missing years, and is null if the previous total is zero.
    """
    previous_total = lag(TOTAL).over(series_window(["country_code"]))
    pct_change = percent_of(col(TOTAL) - previous_total, previous_total)
    enriched = country_totals.withColumn("yoy_pct_change", pct_change).join(
        country_codes, "country_code", "left"
    )
    return add_per_capita(enriched, TOTAL, out="emissions_per_capita").select(
        *COUNTRY_MART.columns
    )


def sector_trends(annual: DataFrame) -> DataFrame:
    """Build the sector mart: tonnes and installations per sector, country and year."""
    return totals_by(annual, "sector", "country_code")


def rank_emitters(
    annual: DataFrame, top_n: int = TOP_EMITTER_COUNT, within: Sequence[str] = ()
) -> DataFrame:
    """Return each year's ``top_n`` largest totals with ``rank_in_year``; ties go to the smaller id.

    ``within`` lists additional columns to partition the ranking by.
    """
    group_cols = [*within, "year"]
    top = top_per_group(
        annual, group_cols, col(TOTAL), "installation_id", top_n, "rank_in_year"
    )
    return top.withColumn("rank_in_year", col("rank_in_year").cast("bigint"))


def top_emitters(
    annual: DataFrame,
    installations: DataFrame,
    top_n: int = TOP_EMITTER_COUNT,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the top-emitter mart. Names can be long, so they are joined after the top-N filter."""
    names = installations.selectExpr("installation_id", "name AS installation_name")
    enriched = rank_emitters(annual, top_n, within).join(names, "installation_id")
    return enriched.select(*TOP_EMITTER_MART.columns, *within)


def allowances_with_verified(
    allowances: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join allowances to the same year's ``verified_tonnes``; unmatched amounts are null."""
    amounts = allowances.select(
        *INSTALLATION_YEAR_KEY, "allocated_tonnes", "surrendered_tonnes"
    )
    verified = totals.select(
        *INSTALLATION_YEAR_KEY, col(TOTAL).alias("verified_tonnes")
    )
    return amounts.join(verified, INSTALLATION_YEAR_KEY, how)


def compliance_gap(
    allowances: DataFrame,
    totals: DataFrame,
    installations: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build the compliance mart: allocated minus verified tonnes per country and year.

    A positive gap is a surplus. Emissions count only where there is an allowance row for the same
    installation and year, so the verified tonnes can be below the country mart's. ``within`` lists
    additional columns of ``installations`` to group by.
    """
    joined = join_installations(
        allowances_with_verified(allowances, totals), installations, *within
    )
    sums = joined.groupBy(*within, "country_code", "year").agg(
        F.sum("allocated_tonnes").alias("allocated_tonnes"),
        F.sum("surrendered_tonnes").alias("surrendered_tonnes"),
        coalesce(F.sum("verified_tonnes"), lit(0.0)).alias("verified_tonnes"),
    )
    return sums.withColumn(
        "compliance_gap_tonnes", expr("allocated_tonnes - verified_tonnes")
    )


def build_marts(
    annual: DataFrame,
    installations: DataFrame,
    allowances: DataFrame,
    country_codes: DataFrame,
) -> dict[str, DataFrame]:
    """Build the four marts, keyed by table name."""
    return {
        COUNTRY_MART.name: country_emissions(annual, country_codes),
        SECTOR_MART.name: sector_trends(annual),
        TOP_EMITTER_MART.name: top_emitters(annual, installations),
        COMPLIANCE_MART.name: compliance_gap(allowances, annual, installations),
    }


def sector_per_capita(sector_mart: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Compute per-capita sector totals so that countries of different sizes can be compared."""
    with_population = sector_mart.join(country_codes, "country_code", "left")
    columns = ["sector", "country_code", "year", TOTAL, "population"]
    return add_per_capita(with_population.select(*columns), TOTAL)
