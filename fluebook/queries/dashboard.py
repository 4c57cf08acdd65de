"""Dashboard queries. Each builds only the part of a mart that it needs, then queries it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, row_number

from fluebook.jobs import build
from fluebook.jobs.dashboard import PAGES, query_pages
from fluebook.operators.combining import union_with_label
from fluebook.operators.series import TOTAL
from fluebook.plans import marts, reports
from fluebook.plans.outlook import Outlook
from fluebook.plans.reports import Selection
from fluebook.queries import RUN_AT, models
from fluebook.sources.dataset import Dataset
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import SECTOR_MART

OVERVIEW_RANGES = ((2013, 2023), (2005, 2020), (2020, 2020), (2090, 2095))
REPORT_FILTERS = Selection(
    (2015, 2022), ("DE", "FR", "IE"), ("Air Transport", "Electricity & Steam")
)
# SQL expressions for the (label, year, amount) columns displayed on each page.
_DISPLAY_COLUMNS = {
    "overview_kpis": ("NULL", "latest_year", "total_mt"),
    "latest_year_by_country": ("country_code", "year", TOTAL),
    "sector_deep_dive": ("sector", "year", TOTAL),
    "compliance_slice": ("country_code", "year", "compliance_gap_tonnes"),
    "top_emitters_for_year": ("installation_id", "year", TOTAL),
    "country_timeline": ("series", "year", "tonnes"),
}

COUNTRY_TOTALS_VIEW = """
    SELECT country_code, year, sum(total_emissions_tonnes) AS total_emissions_tonnes
    FROM {sectors}
    GROUP BY country_code, year
"""
SECTOR_SHARE_QUESTION = """
    SELECT country_code, year,
           s.total_emissions_tonnes AS sector_tonnes,
           c.total_emissions_tonnes AS country_tonnes,
           try_divide(s.total_emissions_tonnes * 100, c.total_emissions_tonnes) AS share_pct
    FROM {sectors} AS s
    JOIN {countries} AS c USING (country_code, year)
    WHERE sector = ? AND year >= ? AND year <= ?
"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for each range in ``OVERVIEW_RANGES`` that has data."""
    return reports.overview_kpis(
        models.country_totals(Dataset(spark, data_dir)), OVERVIEW_RANGES
    )


def latest_year_by_country(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2013, 2021)
) -> DataFrame:
    """Return the country mart rows for the latest year in the range."""
    return reports.latest_year_by_country(
        models.country_emissions(spark, data_dir), years
    )


def sector_deep_dive(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(countries=("DE", "FR", "IE", "PL")),
) -> DataFrame:
    """Sum tonnes per sector and year across the selected countries."""
    sector_mart_df = marts.sector_trends(models.annual_totals(Dataset(spark, data_dir)))
    return reports.sector_deep_dive(sector_mart_df, selection)


def top_emitters_for_year(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the top 20 emitters for ``year`` (default: latest)."""
    dataset = Dataset(spark, data_dir)
    emissions_df = dataset["emissions"]
    installations_df = dataset["installations"]
    if year is None:
        latest_years_df = emissions_df.groupBy("installation_id").agg(
            F.max("year").alias("year")
        )
        max_year = coalesce(F.max("year"), lit(reports.DEFAULT_YEARS[1]))
        year = (
            marts.join_installations(latest_years_df, installations_df)
            .agg(max_year)
            .first()[0]
        )
    annual_df = marts.registered_totals(
        emissions_df.filter(col("year") == year), installations_df
    )
    return reports.top_emitters_for_year(
        marts.top_emitters(annual_df, installations_df), year
    )


def compliance_slice(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the filtered compliance mart with the parity line's endpoint."""
    dataset, selection = Dataset(spark, data_dir), replace(selection, sectors=())
    allowances_df, emissions_df, installations_df = (
        selection.apply(dataset[name])
        for name in ("allowances", "emissions", "installations")
    )
    mart_df = marts.compliance_gap(
        allowances_df, marts.installation_totals(emissions_df), installations_df
    )
    return reports.compliance_slice(mart_df, selection)


def country_timeline(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return actuals, forecasts and anomalies for ``country`` (default: all countries)."""
    totals_df = materialize(models.country_totals(Dataset(spark, data_dir)))
    outlook = Outlook()
    forecast_df = outlook.forecast(totals_df)
    anomalies_df = outlook.anomalies(totals_df)
    return reports.country_timeline(totals_df, forecast_df, anomalies_df, country)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, country and sector filter options."""
    dataset = Dataset(spark, data_dir)
    years_df = (
        dataset["emissions"]
        .groupBy("installation_id")
        .agg(collect_set("year").alias("years"))
    )
    dimensions_df = marts.join_installations(years_df, dataset["installations"]).select(
        "sector", "country_code", explode("years").alias("year")
    )
    return reports.filter_domains(materialize(dimensions_df.distinct()))


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = REPORT_FILTERS,
    top_year: int | None = 2013,
    timeline_country: str | None = "ES",
) -> DataFrame:
    """Publish the marts and outlook tables, then return the rows for every dashboard page."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.publish(*build.stage_marts(warehouse, dataset))
    build.publish_outlook(warehouse, RUN_AT)

    def format_page(page: str, page_df: DataFrame) -> DataFrame:
        label, year, amount = _DISPLAY_COLUMNS[page]
        position = row_number().over(Window.orderBy(*PAGES[page]))
        return page_df.withColumn("position", position).selectExpr(
            "position",
            f"string({label}) AS label",
            f"{year} AS year",
            f"{amount} AS amount",
        )

    page_dfs = query_pages(warehouse, selection, top_year, timeline_country)
    return union_with_label(
        "query_name", {page: format_page(page, page_dfs[page]) for page in PAGES}
    )


def analyst_sql(
    spark: SparkSession,
    data_dir: str,
    sector: str = "Builders' Materials",
    years: tuple[int, int] = reports.DEFAULT_YEARS,
) -> DataFrame:
    """Compute a sector's share of each country's emissions using SQL against the catalog."""
    annual_df = models.annual_totals(Dataset(spark, data_dir))
    with Warehouse.temporary_with_names(spark) as warehouse:
        warehouse.replace(SECTOR_MART, marts.sector_trends(annual_df))
        catalog = warehouse.catalog
        sector_table = catalog.name_of(SECTOR_MART)
        view_sql = COUNTRY_TOTALS_VIEW.format(sectors=sector_table)
        country_view = catalog.bind_view("mart", "country_totals", view_sql)
        query = SECTOR_SHARE_QUESTION.format(
            sectors=sector_table, countries=country_view
        )
        return catalog.query(query, [sector, *years])
