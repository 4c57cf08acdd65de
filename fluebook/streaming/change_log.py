"""Streaming jobs on the upstream change log: the sector mart, capture lag and editing sessions.

Changes can arrive days late and more than once, and each must be counted exactly once. A watermark
would drop late changes. ``dropDuplicates`` without one would keep every id in executor state
indefinitely and shuffle all duplicates of a change to one task. So the streams that count changes
deduplicate against a state table partitioned by week, reading only the weeks present in the batch.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from fluebook.functions.instants import period_number, seconds_between
from fluebook.jobs.changes import IncrementalMart
from fluebook.operators.combining import touched_by, untouched_by
from fluebook.operators.sessions import merge_sessions
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, publish_stream
from fluebook.tables import Table

CHANGE_LAG = Table(
    "mart",
    "mart_change_lag",
    {
        "window_start": "timestamp",
        "change_kind": "string",
        "change_count": "bigint",
        "late_count": "bigint",
        "max_lag_seconds": "bigint",
    },
    key=("window_start", "change_kind"),
)

CORRECTION_SESSIONS = Table(
    "mart",
    "mart_correction_sessions",
    {
        "installation_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "change_count": "bigint",
        "delete_count": "bigint",
        "earliest_year": "int",
        "end_week": "int",
    },
    key=("installation_id", "session_start"),
    partition_column="end_week",
)

_WEEK = timedelta(weeks=1)


def maintain_mart(
    changes: DataFrame, mart: IncrementalMart, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Apply a stream of corrections and deletions to a mart, initializing it first if needed."""
    if not mart.is_started:
        mart.start()
    return publish_stream(changes, mart.warehouse, mart.mart.name, mart.stage, trigger)


def monitor_lag(
    changes: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    length: str = "24 hours",
    every: str = "6 hours",
    late_after: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain ``CHANGE_LAG``: volume and capture lag per change kind, in sliding windows."""
    seen_table = _seen_changes_table("lag_seen_changes")
    lag = seconds_between(col("changed_at"), col("captured_at"))

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        new_changes = _stage_new_changes(warehouse, seen_table, batch_df)
        metrics_df = new_changes.rows.select(
            window("changed_at", length, every)["start"].alias("window_start"),
            "change_kind",
            lit(1).alias("change_count"),
            (lag > late_after.total_seconds()).cast("int").alias("late_count"),
            lag.alias("max_lag_seconds"),
        )
        # The table grows by about a dozen rows a day at any volume, so a full overwrite is cheap.
        grouped = (
            warehouse.read(CHANGE_LAG).unionByName(metrics_df).groupBy(*CHANGE_LAG.key)
        )
        updated_df = grouped.agg(
            F.sum("change_count").alias("change_count"),
            F.sum("late_count").alias("late_count"),
            F.max("max_lag_seconds").alias("max_lag_seconds"),
        )
        return [
            new_changes,
            *warehouse.stage_compaction(seen_table),
            warehouse.stage(CHANGE_LAG, updated_df),
        ]

    return publish_stream(changes, warehouse, "monitor_lag", stage_batch, trigger)


def track_sessions(
    changes: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    pause: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain ``CORRECTION_SESSIONS`` by sessionizing each installation's changes.

    ``pause`` is the maximum gap between changes in a session. A late change may extend or merge
    existing sessions, but not those that ended more than ``pause`` before it. So a batch recomputes
    sessions only for its own installations, from its earliest week onward.
    """
    seen_table = _seen_changes_table("session_seen_changes")
    aggregations = {
        "change_count": F.sum("change_count"),
        "delete_count": F.sum("delete_count"),
        "earliest_year": F.min("earliest_year"),
    }

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        new_changes = _stage_new_changes(warehouse, seen_table, batch_df)
        if not new_changes.partitions:
            return []
        events_df = new_changes.rows.selectExpr(
            "installation_id",
            "changed_at AS session_start",
            "changed_at AS session_end",
            "1L AS change_count",
            "bigint(change_kind = 'delete') AS delete_count",
            "year AS earliest_year",
        )
        first_week = min(new_changes.partitions) - math.ceil(pause / _WEEK)
        weeks = [
            week
            for week in warehouse.partitions(CORRECTION_SESSIONS)
            if week >= first_week
        ]
        existing_df = warehouse.read(CORRECTION_SESSIONS, weeks)
        join_keys = ["installation_id"]
        intervals_df = (
            touched_by(existing_df, events_df, join_keys)
            .drop("end_week")
            .unionByName(events_df)
        )
        sessions_df = merge_sessions(
            intervals_df, "installation_id", pause, aggregations
        )
        updated_df = sessions_df.withColumn(
            "end_week", period_number(col("session_end"), _WEEK)
        )
        unchanged_df = untouched_by(existing_df, events_df, join_keys)
        sessions_write = warehouse.stage(
            CORRECTION_SESSIONS, unchanged_df.unionByName(updated_df), weeks
        )
        return [new_changes, *warehouse.stage_compaction(seen_table), sessions_write]

    return publish_stream(changes, warehouse, "track_sessions", stage_batch, trigger)


def _seen_changes_table(name: str) -> Table:
    columns = {
        "change_id": "bigint",
        "change_kind": "string",
        "installation_id": "string",
        "year": "int",
        "changed_at": "timestamp",
        "captured_at": "timestamp",
        "week": "int",
    }
    return Table("state", name, columns, key=("change_id",), partition_column="week")


def _stage_new_changes(
    warehouse: Warehouse, seen_table: Table, batch_df: DataFrame
) -> StagedWrite:
    """Stage the distinct changes not yet in ``seen_table``. Duplicates share a week partition."""
    changes = seen_table.conform(
        batch_df.withColumn("week", period_number(col("changed_at"), _WEEK))
    )
    new_df = changes.distinct()
    if warehouse.has(seen_table):
        weeks = [row.week for row in changes.select("week").distinct().collect()]
        new_df = new_df.join(
            warehouse.read(seen_table, weeks), "change_id", "left_anti"
        )
    return warehouse.stage_append(seen_table, new_df)
