"""Dashboard report queries. They read only from marts, never from the raw tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    struct,
)

from fluebook.functions.ratios import percent_of
from fluebook.operators.combining import union_with_label
from fluebook.operators.series import TOTAL, series_window
from fluebook.plans.marts import TOP_EMITTER_COUNT

# Default range for the year filter when the warehouse is empty.
DEFAULT_YEARS = (2013, 2023)


@dataclass(frozen=True)
class Selection:
    """Filters on year range (inclusive), country and sector. ``None`` or empty selects all."""

    years: tuple[int, int] | None = DEFAULT_YEARS
    countries: Sequence[str] = ()
    sectors: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply each filter whose column exists in ``df``."""
        filtered_df = df
        if self.years and "year" in df.columns:
            filtered_df = filtered_df.filter(col("year").between(*self.years))
        for column, values in (
            ("country_code", self.countries),
            ("sector", self.sectors),
        ):
            if values and column in df.columns:
                filtered_df = filtered_df.filter(col(column).isin(*values))
        return filtered_df


def overview_kpis(
    country_mart_df: DataFrame, year_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return KPIs for the latest year in each range, omitting ranges with no data.

    ``yoy_pct`` compares against the previous calendar year. It is 0 if that year is outside the
    range, has no rows or sums to zero.
    """
    range_structs = [
        struct(lit(start_year).alias("year_min"), lit(end_year).alias("year_max"))
        for start_year, end_year in dict.fromkeys(year_ranges)
    ]
    range_cols = ["year_min", "year_max"]
    yearly_df = (
        country_mart_df.select("*", inline(array(*range_structs)))
        .filter("year BETWEEN year_min AND year_max")
        .groupBy(*range_cols, "year")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            F.count("*").alias("country_count"),
            F.sum("installation_count").alias("installation_count"),
        )
    )
    range_window = series_window(range_cols)
    previous_total = F.sum(TOTAL).over(range_window.rangeBetween(-1, -1))
    yoy_pct = coalesce(
        percent_of(col(TOTAL) - previous_total, previous_total), lit(0.0)
    )
    return (
        yearly_df.withColumns(
            {"yoy_pct": yoy_pct, "next_year": lead("year").over(range_window)}
        )
        .filter("next_year IS NULL")
        .select(
            *range_cols,
            col("year").alias("latest_year"),
            (col(TOTAL) / 1_000_000).alias("total_mt"),
            "yoy_pct",
            "country_count",
            "installation_count",
        )
    )


def latest_year_by_country(
    country_mart_df: DataFrame, years: tuple[int, int]
) -> DataFrame:
    """Return the rows for the latest year in the range, as shown on the country map."""
    return _filter_latest_year(Selection(years).apply(country_mart_df))


def sector_deep_dive(sector_mart_df: DataFrame, selection: Selection) -> DataFrame:
    """Sum tonnes per sector and year across the selected countries."""
    return (
        selection.apply(sector_mart_df)
        .groupBy("sector", "year")
        .agg(F.sum(TOTAL).alias(TOTAL))
    )


def top_emitters_for_year(
    top_emitter_mart_df: DataFrame, year: int | None = None, count: int = 20
) -> DataFrame:
    """Return the top ``count`` emitters for ``year`` (default: latest), ordered by rank."""
    if count > TOP_EMITTER_COUNT:
        raise ValueError(
            f"the mart holds only the {TOP_EMITTER_COUNT} largest emitters of a year"
        )
    top_df = top_emitter_mart_df.filter(col("rank_in_year") <= count)
    year_df = (
        _filter_latest_year(top_df)
        if year is None
        else top_df.filter(col("year") == year)
    )
    return year_df.orderBy("rank_in_year").limit(count)


def compliance_slice(compliance_mart_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter the compliance mart and add ``parity_max_tonnes``, the parity line's endpoint."""
    # An unpartitioned window is safe here: there is only one row per country and year.
    parity_max = F.max(greatest("allocated_tonnes", "surrendered_tonnes")).over(
        Window.partitionBy()
    )
    return selection.apply(compliance_mart_df).withColumn(
        "parity_max_tonnes", parity_max
    )


def country_timeline(
    country_mart_df: DataFrame,
    forecast_df: DataFrame,
    anomalies_df: DataFrame,
    country: str | None = None,
) -> DataFrame:
    """Union actuals, forecasts and anomalies for one or all countries, by ``series`` and year."""
    key_cols = ["country_code", "year"]
    series_dfs = {
        "actual": country_mart_df.selectExpr(*key_cols, f"{TOTAL} AS tonnes"),
        "forecast": forecast_df.selectExpr(
            *key_cols, "forecast_tonnes AS tonnes", "lower_band", "upper_band"
        ),
        "anomaly": anomalies_df.selectExpr(
            *key_cols, f"{TOTAL} AS tonnes", "z_score", "severity"
        ),
    }
    measures = ["tonnes", "lower_band", "upper_band", "z_score", "severity"]
    timeline_df = union_with_label("series", series_dfs).select(
        "country_code", "series", "year", *measures
    )
    if country is not None:
        timeline_df = timeline_df.filter(col("country_code") == country)
    return timeline_df.orderBy("country_code", "series", "year")


def filter_domains(sector_mart_df: DataFrame) -> DataFrame:
    """Return the options for each report filter, with ``position`` as the display order."""
    options_df = sector_mart_df.selectExpr("""stack(4,
            'year', CAST(year AS BIGINT), CAST(year AS STRING),
            'top_emitter_year', -CAST(year AS BIGINT), CAST(year AS STRING),
            'country', 0L, country_code,
            'sector', 0L, sector
        ) AS (domain_name, number, choice)""").distinct()
    position = row_number().over(
        Window.partitionBy("domain_name").orderBy("number", "choice")
    )
    default_min_year, default_max_year = DEFAULT_YEARS
    bounds_df = sector_mart_df.agg(
        lit(1).alias("position"),
        coalesce(F.min("year"), lit(default_min_year)).cast("string").alias("year_min"),
        coalesce(F.max("year"), lit(default_max_year)).cast("string").alias("year_max"),
    ).unpivot("position", ["year_min", "year_max"], "domain_name", "choice")
    return options_df.select(
        "domain_name", position.alias("position"), "choice"
    ).unionByName(bounds_df)


def _filter_latest_year(df: DataFrame) -> DataFrame:
    return df.filter(col("year") == df.agg(F.max("year")).scalar())
