"""Year-over-year change and outlier scores for annual time series.

Each ``key`` identifies a series with one row per year, so window partitions stay small regardless
of the number of series. Missing years are skipped rather than imputed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lag,
    last,
    stddev,
    try_divide,
    when,
)

from fluebook.functions.ratios import growth_pct, nan_to_null

TOTAL = "total_emissions_tonnes"
# Anomalies with an absolute z-score above this have severity "critical" instead of "warning".
CRITICAL_SCORE = 4.0


def series_window(key: Sequence[str], year_col: str = "year") -> WindowSpec:
    """Return a window partitioned by series key and ordered by year."""
    return Window.partitionBy(*key).orderBy(year_col)


def add_yoy(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    year_col: str = "year",
    out: str | None = None,
    carry_forward: bool = True,
) -> DataFrame:
    """Add the percent change from the series' previous row as ``out`` or ``<value_col>_yoy_pct``.

    If ``carry_forward`` is set, null values are forward-filled for the calculation. Rows with a
    null in any key column belong to no series and get a null result.
    """
    key_window = series_window(key, year_col)
    current = nan_to_null(col(value_col))
    if carry_forward:
        preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
        previous = last(current, ignorenulls=True).over(preceding)
        current = coalesce(current, "_previous")
    else:
        previous = lag(current).over(key_window)
    key_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    yoy_pct = when(key_not_null, growth_pct(current, col("_previous")))
    lagged = df.withColumn("_previous", previous)
    return lagged.withColumn(out or f"{value_col}_yoy_pct", yoy_pct).drop("_previous")


def rolling_zscore(
    df: DataFrame,
    key: Sequence[str],
    value_col: str = TOTAL,
    year_col: str = "year",
    window: int = 3,
) -> DataFrame:
    """Add ``yoy_pct`` and its ``z_score`` relative to the preceding ``window`` rows.

    Infinite changes are scored but excluded from the baseline. The score is null unless the
    baseline has at least two distinct values.
    """
    if window < 2:
        raise ValueError("a baseline needs a window of at least two rows")
    yoy_pct = col("yoy_pct")
    finite = when(F.abs(yoy_pct) < math.inf, yoy_pct)
    baseline = series_window(key, year_col).rowsBetween(-window, -1)
    z_score = try_divide(
        yoy_pct - avg(finite).over(baseline), stddev(finite).over(baseline)
    )
    return add_yoy(df, key, value_col, year_col, "yoy_pct").withColumn(
        "z_score", nan_to_null(z_score)
    )


def flag_anomalies(
    df: DataFrame,
    key: Sequence[str],
    value_col: str = TOTAL,
    year_col: str = "year",
    window: int = 3,
    threshold: float = 2.5,
) -> DataFrame:
    """Return rows whose absolute ``rolling_zscore`` exceeds ``threshold``, with a ``severity``."""
    abs_z_score = F.abs("z_score")
    severity = when(abs_z_score > CRITICAL_SCORE, "critical").otherwise("warning")
    scored = rolling_zscore(
        df.select(*key, year_col, value_col), key, value_col, year_col, window
    )
    return scored.filter(abs_z_score > threshold).withColumn("severity", severity)
