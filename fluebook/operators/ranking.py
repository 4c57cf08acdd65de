"""Rank rows within groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from fluebook.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    tie_breaker: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the ``n`` rows with the highest ``value`` per group, numbered in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit within each partition before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(value.desc(), tie_breaker)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def add_dense_index(df: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Add the zero-based dense rank of ``value_col`` as ``index_col``; null for missing values.

    Each range partition is numbered independently, then offset by the preceding partition sizes.
    """
    sorted_values = df.select(value_col).dropna().distinct().orderBy(value_col)
    id_cols = {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
    numbered = materialize(sorted_values.withColumns(id_cols))
    ranges = numbered.groupBy("_range").agg(
        count("*").alias("n"), F.min("_number").alias("low")
    )
    preceding_count = F.sum("n").over(Window.orderBy("_range")) - col("n")
    offsets = ranges.select("_range", (preceding_count - col("low")).alias("_shift"))
    indexed = numbered.join(broadcast(offsets), "_range")
    return df.join(
        indexed.select(value_col, expr("_number + _shift").alias(index_col)),
        value_col,
        "left",
    )


def compute_exact_ranks(
    targets: DataFrame, df: DataFrame, group_col: str, value_col: str, tie_breaker: str
) -> DataFrame:
    """Compute the exact descending ``rank`` within ``df`` for a few ``targets`` per group.

    Avoids a full sort by using the target rows as bucket boundaries. Each row is assigned a bucket
    by binary search, and a target's rank is derived from the counts of the preceding buckets.
    """
    sort_key = struct((-col(value_col)).alias("value"), col(tie_breaker).alias("name"))
    bounds = materialize(
        targets.groupBy(group_col).agg(sort_array(collect_list(sort_key)).alias("cuts"))
    )
    max_bound_count = bounds.agg(F.max(size("cuts"))).first()[0] or 0

    bucketed = df.select(group_col, sort_key.alias("place"), lit(0).alias("slot")).join(
        bounds, group_col
    )
    for bit in reversed(range(max_bound_count.bit_length())):
        probe_index = f"slot + {1 << bit}"
        bucketed = bucketed.withColumn(
            "slot",
            expr(
                f"if(try_element_at(cuts, {probe_index}) <= place, {probe_index}, slot)"
            ),
        )

    target_id = expr("get(cuts, slot - 1).name").alias(tie_breaker)
    preceding = (
        Window.partitionBy(group_col)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding), lit(0)) + 1
    ranked = (
        bucketed.groupBy(group_col, "slot", target_id).count().withColumn("rank", rank)
    )
    return ranked.filter("slot > 0").select(group_col, tie_breaker, "rank")
