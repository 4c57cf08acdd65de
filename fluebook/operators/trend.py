"""Ordinary least squares (OLS) trends, forecasts and backtests for annual time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    first,
    greatest,
    inline,
    lead,
    lit,
    regr_slope,
    sqrt,
    struct,
    var_pop,
    when,
)

from fluebook.operators.series import TOTAL, series_window

MODEL_NAME = "ols_linear"
# Half-width of the one-year-ahead prediction interval in standard errors (normal 95% interval).
BAND_ERRORS = 1.96


def fit_trend(
    df: DataFrame, key: Sequence[str], value_col: str = TOTAL, year_col: str = "year"
) -> DataFrame:
    """Fit an OLS trend line to each series.

    Returns ``year_count``, ``last_year``, ``slope``, ``intercept`` and ``stderr``, the residual
    standard error. A series covering a single year gets zero slope and zero error. Rows with a
    null key, year or value are excluded.
    """
    key_window = Window.partitionBy(*key)
    points = df.dropna(subset=[*key, year_col, value_col]).select(
        *key,
        col(year_col).alias("_x"),
        col(value_col).alias("_y"),
        avg(year_col).over(key_window).alias("_mean_x"),
        avg(value_col).over(key_window).alias("_mean_y"),
        regr_slope(value_col, year_col).over(key_window).alias("_slope"),
    )
    # Sum the squared residuals directly. Deriving them from sums of squares causes catastrophic
    # cancellation for near-linear series in the hundreds of millions of tonnes.
    squared_error = F.expr(
        "coalesce(sum(pow(_y - _mean_y - _slope * (_x - _mean_x), 2)), 0)"
    )
    slope = coalesce(first("_slope"), lit(0.0))
    return points.groupBy(*key).agg(
        F.count("*").alias("year_count"),
        F.max("_x").alias("last_year"),
        slope.alias("slope"),
        (first("_mean_y") - slope * first("_mean_x")).alias("intercept"),
        _standard_error(squared_error, F.count("*")).alias("stderr"),
    )


def forecast(
    df: DataFrame,
    key: Sequence[str],
    value_col: str = TOTAL,
    year_col: str = "year",
    horizon: int = 5,
    min_history: int = 4,
) -> DataFrame:
    """Forecast ``horizon`` years past the end of each series with at least ``min_history`` rows.

    The prediction interval widens with the square root of the horizon. Forecasts and bounds are
    clipped at zero.
    """
    years_ahead = explode(lit(list(range(1, horizon + 1))).cast("array<int>"))
    targets = (
        fit_trend(df, key, value_col, year_col)
        .filter(col("year_count") >= min_history)
        .withColumn("horizon", years_ahead)
        .withColumn(year_col, col("last_year") + col("horizon"))
    )
    y_pred = col("intercept") + col("slope") * col(year_col)
    return targets.select(
        *key, year_col, *_forecast_with_bounds(y_pred), lit(MODEL_NAME).alias("model")
    )


def backtest_forecasts(
    df: DataFrame,
    key: Sequence[str],
    value_col: str = TOTAL,
    year_col: str = "year",
    horizon: int = 5,
    min_history: int = 4,
) -> DataFrame:
    """Backtest ``forecast`` with an expanding window, for every target year with a known actual.

    Returns one row per series, ``origin_year`` and ``horizon`` with the forecast, its prediction
    interval, ``actual_tonnes`` and ``origin_tonnes``, the last value known at the origin.
    """
    points = df.dropna(subset=[*key, year_col, value_col]).select(
        *key, col(year_col).alias("_x"), col(value_col).alias("_y")
    )
    key_window = series_window(key, "_x")
    expanding = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    actual = struct(col("_x").alias("_target"), col("_y").alias("actual_tonnes"))
    next_actuals = [
        lead(actual, step).over(key_window) for step in range(1, max(horizon, 1) + 1)
    ]
    fits = points.withColumns(
        {
            "_n": F.count("*").over(expanding),
            "_mean_x": avg("_x").over(expanding),
            "_mean_y": avg("_y").over(expanding),
            "_variance_x": var_pop("_x").over(expanding),
            "_slope": coalesce(regr_slope("_y", "_x").over(expanding), lit(0.0)),
            "_next_rows": array(*next_actuals),
        }
    )
    # Each new point adds residual^2 / (1 - leverage) to the sum of squared errors (SSE), so a
    # running sum gives the SSE at every origin in one pass, without catastrophic cancellation.
    residual = F.expr("_y - _mean_y - _slope * (_x - _mean_x)")
    leverage = F.expr("(1 + pow(_x - _mean_x, 2) / _variance_x) / _n")
    sse_delta = when(col("_n") > 2, F.pow(residual, 2) / (1 - leverage)).otherwise(0.0)
    backtests = (
        fits.withColumn(
            "stderr", _standard_error(F.sum(sse_delta).over(expanding), col("_n"))
        )
        .filter(col("_n") >= min_history)
        .select("*", inline("_next_rows"))
        .withColumn("horizon", F.expr("_target - _x"))
        .filter(col("horizon") <= horizon)
    )
    return backtests.select(
        *key,
        col("_x").alias("origin_year"),
        "horizon",
        col("_y").alias("origin_tonnes"),
        "actual_tonnes",
        *_forecast_with_bounds(F.expr("_mean_y + _slope * (_target - _mean_x)")),
    )


def _standard_error(squared_error: Column, count: Column) -> Column:
    return sqrt(squared_error / greatest(count - 2, lit(1)))


def _forecast_with_bounds(y_pred: Column) -> list[Column]:
    """Return the point forecast and its bounds at ``horizon``, each clipped at zero separately."""
    margin = BAND_ERRORS * col("stderr") * sqrt("horizon")
    exprs = {
        "forecast_tonnes": y_pred,
        "lower_band": y_pred - margin,
        "upper_band": y_pred + margin,
    }
    return [greatest(expr, lit(0.0)).alias(name) for name, expr in exprs.items()]
