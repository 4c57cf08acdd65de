"""Simple derived metrics for any DataFrame with the required columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fluebook.functions.ratios import nan_to_null, safe_divide


def add_per_capita(
    df: DataFrame,
    value_col: str,
    population_col: str = "population",
    out: str | None = None,
) -> DataFrame:
    """Add ``value_col / population_col`` as ``out`` (default ``<value_col>_per_capita``).

    The result is null for rows with no population.
    """
    per_capita = safe_divide(col(value_col), col(population_col))
    return df.withColumn(out or f"{value_col}_per_capita", per_capita)


def sector_rollup(df: DataFrame, *value_cols: str) -> DataFrame:
    """Sum ``value_cols`` (default ``verified_tonnes``) by sector and year.

    Rows with a null sector or year are dropped. A group with no values sums to 0.
    """
    sums = (
        coalesce(F.sum(nan_to_null(col(name))), lit(0.0)).alias(name)
        for name in value_cols or ["verified_tonnes"]
    )
    return df.dropna(subset=["sector", "year"]).groupBy("sector", "year").agg(*sums)
