"""Incremental sessionization with support for late-arriving events."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from fluebook.functions.instants import to_micros, period_number


def merge_sessions(
    intervals: DataFrame, key: str, max_gap: timedelta, measures: Mapping[str, Column]
) -> DataFrame:
    """Merge each key's intervals into sessions where they are at most ``max_gap`` apart.

    An interval has ``session_start`` and ``session_end`` and is either a single event or an
    existing session. ``measures`` must support re-aggregation, as sum and min do.

    Intervals that start in the same ``max_gap``-long time bucket always share a session, so they
    are pre-aggregated within each task. Even a hot key's window holds only one row per bucket.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(measure.alias(name) for name, measure in measures.items()),
    ]
    time_bucket = period_number(col("session_start"), max_gap).alias("slot")
    key_window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("session_start") - unix_micros(previous_end)
    return (
        intervals.groupBy(key, time_bucket)
        .agg(*agg_exprs)
        .withColumn("after_pause", gap_micros > to_micros(max_gap))
        .withColumn("session_no", count_if("after_pause").over(key_window))
        .groupBy(key, "session_no")
        .agg(*agg_exprs)
        .drop("session_no")
    )
