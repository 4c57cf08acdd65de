"""Forecasting, anomaly detection and forecast backtesting for emission totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fluebook.operators import series, trend
from fluebook.tables import TONNES_TOLERANCE


@dataclass(frozen=True)
class Outlook:
    """Forecast and anomaly detection settings, applied to totals per ``key`` and year.

    ``horizon`` is in years; ``min_history`` and ``window`` are row counts within a series;
    ``threshold`` is the absolute z-score that a change must exceed to be flagged.
    """

    key: str = "country_code"
    horizon: int = 5
    min_history: int = 4
    threshold: float = 2.5
    window: int = 3

    def forecast(self, totals_df: DataFrame) -> DataFrame:
        """Forecast ``horizon`` years per series with a least-squares trend and an error band."""
        return trend.forecast(
            totals_df, [self.key], horizon=self.horizon, min_history=self.min_history
        )

    def series(self, totals_df: DataFrame) -> DataFrame:
        """Return ``year_count``, ``last_year`` and the ``skipped`` flag for each series."""
        return totals_df.groupBy(self.key).agg(
            count("*").alias("year_count"),
            F.max("year").alias("last_year"),
            (count("*") < self.min_history).alias("skipped"),
        )

    def coverage(self, totals_df: DataFrame, published_df: DataFrame) -> DataFrame:
        """Return ``series`` keyed by ``series_id``, with published row counts and audit columns."""
        audit_cols = (
            F.max(name).alias(name) for name in ("_source_file", "_generated_at")
        )
        stats_df = published_df.groupBy(self.key).agg(
            count("*").alias("forecast_rows"), *audit_cols
        )
        coverage_df = self.series(totals_df).join(stats_df, self.key, "left")
        return coverage_df.fillna(0, "forecast_rows").withColumnRenamed(
            self.key, "series_id"
        )

    def anomalies(self, totals_df: DataFrame) -> DataFrame:
        """Return the years whose change is an outlier relative to the trailing window."""
        return series.flag_anomalies(
            totals_df, [self.key], window=self.window, threshold=self.threshold
        )


def forecast_backtest(
    annual_df: DataFrame, horizon: int = 5, min_history: int = 4
) -> DataFrame:
    """Backtest installation forecasts and return accuracy metrics per sector and horizon.

    ``mae_tonnes`` is the mean absolute error, ``naive_mae_tonnes`` is the same metric for a
    last-value baseline, and ``coverage_pct`` is the percentage of actuals inside the forecast band.
    """
    backtest_df = trend.backtest_forecasts(
        annual_df,
        ["installation_id", "sector"],
        horizon=horizon,
        min_history=min_history,
    )
    actual = col("actual_tonnes")
    is_within_band = actual.between(
        col("lower_band") - TONNES_TOLERANCE, col("upper_band") + TONNES_TOLERANCE
    )
    return backtest_df.groupBy("sector", "horizon").agg(
        count("*").alias("case_count"),
        avg(F.abs(actual - col("forecast_tonnes"))).alias("mae_tonnes"),
        avg(F.abs(actual - col("origin_tonnes"))).alias("naive_mae_tonnes"),
        (count_if(is_within_band) * 100.0 / count("*")).alias("coverage_pct"),
    )
