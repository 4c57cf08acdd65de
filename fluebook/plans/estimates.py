"""Sketch-based aggregates for metrics that cannot be derived from the marts' sums and counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from fluebook.functions.cells import is_missing
from fluebook.operators.series import TOTAL, series_window

PERCENTILES = (10, 50, 90, 99)


def installation_counts_by_range(
    annual: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Compute approximate distinct installations and exact tonnes per country and year range.

    The data is read once into a HyperLogLog sketch per country and year, and the sketches are
    merged over each range. The standard error is 0.8% at 14 bits and halves with two more bits.
    """
    yearly_sketches = annual.groupBy("country_code", "year").agg(
        hll_sketch_agg(xxhash64("installation_id"), precision_bits).alias("sketch"),
        F.sum(TOTAL).alias(TOTAL),
    )
    start_years = collect_list("year").over(series_window(["country_code"]))
    range_window = series_window(["country_code", "year_min"])
    return (
        yearly_sketches.withColumn("starts", start_years)
        .withColumn("year_min", explode("starts"))
        .select(
            "country_code",
            "year_min",
            col("year").alias("year_max"),
            hll_sketch_estimate(hll_union_agg("sketch").over(range_window)).alias(
                "installation_estimate"
            ),
            F.sum(TOTAL).over(range_window).alias(TOTAL),
        )
    )


def size_percentiles(annual: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of installation totals per sector and year, for peer comparison."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    aggregated = annual.groupBy("sector", "year").agg(
        count("*").alias("installation_count"),
        percentile_approx(TOTAL, fractions, int(1 / rank_error)).alias("found"),
    )
    columns = {
        f"p{percentile}": get("found", i) for i, percentile in enumerate(PERCENTILES)
    }
    return aggregated.withColumns(columns).drop("found")


def frequent_reporters(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return installations with more than ``min_share`` of the rows that have an installation id.

    The counts are exact: map-side partial aggregation makes hot keys the cheapest to count.
    """
    rows_with_id = feed.filter(~is_missing("installation_id"))
    return (
        rows_with_id.groupBy("installation_id")
        .agg(count("*").alias("row_estimate"))
        .withColumn("total_rows", rows_with_id.agg(count("*")).scalar())
        .filter(col("row_estimate") > col("total_rows") * min_share)
    )
