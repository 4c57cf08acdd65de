"""Fit linear trends that are robust to outliers, such as a misreported year."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from fluebook.functions.kernels import fit_huber_lines
from fluebook.operators.series import TOTAL

_FIT_COLUMNS = ["delta", "slope", "intercept", "loss"]


def fit_robust_trend(
    df: DataFrame,
    key: Sequence[str],
    value_col: str = TOTAL,
    year_col: str = "year",
    min_history: int = 4,
) -> DataFrame:
    """Fit a line minimizing the Huber ``loss`` to each series with at least ``min_history`` rows.

    The loss is quadratic for residuals up to ``delta`` and linear beyond. ``delta`` is twice the
    median absolute deviation of the series' values, with a minimum of 1. Expects one row per
    series and year.
    """
    if min_history < 2:
        raise ValueError("a line needs at least two years")

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_batch(years: pd.Series, values: pd.Series) -> pd.DataFrame:
        fits = np.empty((len(years), len(_FIT_COLUMNS)))
        for indices in years.groupby(years.map(len)).indices.values():
            fits[indices] = fit_huber_lines(
                np.stack(years.values[indices]), np.stack(values.values[indices])
            )
        return pd.DataFrame(fits, columns=_FIT_COLUMNS)

    point = struct(col(year_col).alias("x"), col(value_col).cast("double").alias("y"))
    return (
        df.dropna(subset=[*key, year_col, value_col])
        .groupBy(*key)
        .agg(
            count("*").alias("year_count"),
            sort_array(collect_list(point)).alias("points"),
        )
        .where(col("year_count") >= min_history)
        .withColumn("fit", fit_batch("points.x", "points.y"))
        .select(*key, "year_count", "fit.*")
    )
