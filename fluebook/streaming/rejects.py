"""Streaming job that aggregates quarantined rows by week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, window
from pyspark.sql.streaming import StreamingQuery

from fluebook.functions.instants import utc_year
from fluebook.operators.combining import touched_by, untouched_by
from fluebook.sources.upserts import UpsertTable
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, publish_stream
from fluebook.tables import Table

# Refresh cycles start on Mondays at 06:00 UTC; windows align to the epoch, a Thursday at midnight.
_CYCLE, _CYCLE_OFFSET = "7 days", "4 days 6 hours"
_WEEK_KEY_COLUMNS = {"source_table": "string", "week_start": "timestamp"}


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per key. Counts only increase, so the latest is the maximum."""
    max_count = F.max("rejected_count").alias("rejected_count")
    return counts.groupBy(*_WEEK_KEY_COLUMNS, "error", "week_year").agg(max_count)


ERROR_COUNTS = UpsertTable(
    Table(
        "state",
        "weekly_error_counts",
        {
            **_WEEK_KEY_COLUMNS,
            "error": "string",
            "rejected_count": "bigint",
            "week_year": "int",
        },
        key=(*_WEEK_KEY_COLUMNS, "error"),
        partition_column="week_year",
    ),
    _get_latest_counts,
)

WEEKLY_REJECTS = Table(
    "mart",
    "mart_weekly_rejects",
    {
        **_WEEK_KEY_COLUMNS,
        "rejected_count": "bigint",
        "total_so_far": "bigint",
        "top_error": "string",
    },
    key=tuple(_WEEK_KEY_COLUMNS),
)


def monitor_rejects(
    entries: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``WEEKLY_REJECTS``: reject count and most common error per table and refresh cycle.

    An entry is counted in the week of its ``_loaded_at``, no matter how late it arrives.
    """
    week_keys = list(_WEEK_KEY_COLUMNS)
    cycle_window = window("_loaded_at", _CYCLE, _CYCLE, _CYCLE_OFFSET)
    window_start = col("window.start")
    counts_stream = (
        entries.groupBy("source_table", cycle_window, "error")
        .agg(count("*").alias("rejected_count"))
        .withColumns({"week_start": window_start, "week_year": utc_year(window_start)})
    )

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        writes = ERROR_COUNTS.stage(warehouse, batch_df)
        batch_write = writes[0]
        existing_df = warehouse.read(ERROR_COUNTS.table, batch_write.partitions)
        counts = _get_latest_counts(
            touched_by(existing_df, batch_write.rows, week_keys).unionByName(
                batch_write.rows
            )
        )
        updated_df = counts.groupBy(*week_keys).agg(
            F.sum("rejected_count").alias("rejected_count"),
            min_by("error", struct(-col("rejected_count"), "error")).alias("top_error"),
        )
        unchanged_df = untouched_by(
            warehouse.read(WEEKLY_REJECTS), batch_write.rows, week_keys
        )
        running_total = F.sum("rejected_count").over(
            Window.partitionBy("source_table").orderBy("week_start")
        )
        weekly_df = (
            unchanged_df.drop("total_so_far")
            .unionByName(updated_df)
            .withColumn("total_so_far", running_total)
        )
        return [*writes, warehouse.stage(WEEKLY_REJECTS, weekly_df)]

    return publish_stream(
        counts_stream, warehouse, "monitor_rejects", stage_batch, trigger, "update"
    )
