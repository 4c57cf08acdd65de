"""Annual time series queries: year-over-year changes, trends, forecasts and anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from fluebook.jobs.build import publish_forecasts, publish_outlook
from fluebook.operators import series
from fluebook.operators.combining import union_by_name
from fluebook.operators.robust_trend import fit_robust_trend
from fluebook.operators.trend import fit_trend
from fluebook.plans import marts, movements, outlook
from fluebook.plans.outlook import Outlook
from fluebook.queries import RUN_AT
from fluebook.queries.models import annual_totals, country_totals
from fluebook.sources.dataset import Dataset
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import ANOMALY_MART, COUNTRY_CODES, COUNTRY_MART, FORECAST_MART


def emissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-year linear trend forecast per country, with widening intervals."""
    return Outlook().forecast(country_totals(Dataset(spark, data_dir)))


def emissions_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years whose annual change is an outlier relative to the previous three."""
    return Outlook().anomalies(country_totals(Dataset(spark, data_dir)))


def installation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-year linear trend forecast per installation, with widening intervals."""
    return Outlook("installation_id").forecast(_installation_totals(spark, data_dir))


def installation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installation-years with an anomalous change, for verifiers to review."""
    return Outlook("installation_id").anomalies(_installation_totals(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both forecasts and return each series' skip status or forecast metadata."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return publish_forecasts(
        warehouse, data["emissions"], data["installations"], RUN_AT
    )


def forecast_anomaly_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast and anomaly marts twice and return a summary per run and table.

    The first run uses defaults; the next day's run has only critical anomalies and no forecast.
    """
    warehouse = Warehouse.temporary(spark)
    totals = country_totals(Dataset(spark, data_dir))
    warehouse.replace(
        COUNTRY_MART, marts.enrich_country_totals(totals, COUNTRY_CODES.empty(spark))
    )
    tonnes_columns = {FORECAST_MART: "forecast_tonnes", ANOMALY_MART: series.TOTAL}
    summaries = []
    for day, settings in enumerate([Outlook(), Outlook(horizon=0, threshold=4.0)]):
        publish_outlook(warehouse, RUN_AT + timedelta(days=day), settings)
        summaries += [
            warehouse.read(table).agg(
                lit(day + 1).alias("run_no"),
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                count_distinct("country_code").alias("country_count"),
                F.sum(column).alias("total_tonnes"),
                F.max("_generated_at").alias("generated_at"),
            )
            for table, column in tonnes_columns.items()
        ]
    return union_by_name(summaries)


def installation_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emission row with its change from the same activity's previous report."""
    series_key = ["installation_id", "activity_type"]
    reports = Dataset(spark, data_dir)["emissions"].select(
        *series_key, "year", "verified_tonnes"
    )
    return series.add_yoy(reports, series_key, "verified_tonnes")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each annual change's z-score against the previous three, per sector and country."""
    totals = marts.sector_trends(annual_totals(Dataset(spark, data_dir)))
    return series.rolling_zscore(
        totals.drop("installation_count"), ["sector", "country_code"]
    )


def linear_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend line to each installation's annual totals."""
    return fit_trend(_installation_totals(spark, data_dir), ["installation_id"])


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend line to each installation's annual totals."""
    return fit_robust_trend(_installation_totals(spark, data_dir), ["installation_id"])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest installation forecasts on past years and return results per sector and horizon."""
    return outlook.forecast_backtest(annual_totals(Dataset(spark, data_dir)))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five installations with the largest change in each anomalous country-year."""
    return movements.anomaly_drivers(annual_totals(Dataset(spark, data_dir)))


def yoy_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's annual change by entering, exiting and continuing installations."""
    return movements.yoy_decomposition(annual_totals(Dataset(spark, data_dir)))


def top_emitter_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 emitters with their prior-year rank and share of emissions."""
    return movements.top_emitter_movement(annual_totals(Dataset(spark, data_dir)))


def _installation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.installation_totals(Dataset(spark, data_dir)["emissions"])
