"""Maintain the SCD Type 2 history of the installation register.

The history does not record runs that found no change, but those runs are needed to place a
late-arriving extract correctly. Every applied extract is therefore also stored in ``SNAPSHOTS``.
"""

from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, lit, unix_micros

from fluebook.functions.instants import timestamp_literal
from fluebook.operators.history import extend_history
from fluebook.session import run_in_parallel
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import INSTALLATION_HISTORY, Table

TRACKED_COLUMNS = ["installation_name", "country_code", "sector"]
SNAPSHOTS = Table(
    "state",
    "history_sightings",
    {
        name: INSTALLATION_HISTORY.columns[name]
        for name in (
            "installation_id",
            "valid_from",
            *TRACKED_COLUMNS,
            "latitude",
            "longitude",
        )
    },
    key=("installation_id", "valid_from"),
    nullable=("latitude", "longitude"),
)
_LAST_RUN_KEY = "history_last_run_micros"


def to_extract(register: DataFrame, run_at: datetime) -> DataFrame:
    """Add ``run_at`` to the register as its ``extracted_at`` timestamp."""
    return register.withColumn("extracted_at", timestamp_literal(run_at))


def init_history(warehouse: Warehouse, installations: DataFrame) -> DataFrame:
    """Reset the history to one open version per stored installation, valid from its load time."""
    snapshot = _to_snapshot(installations, "_loaded_at")
    versions = _apply_snapshots(INSTALLATION_HISTORY.empty(warehouse.spark), snapshot)
    staged_writes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.stage(INSTALLATION_HISTORY, versions),
        lambda: warehouse.stage(SNAPSHOTS, snapshot),
    )
    warehouse.publish(*staged_writes, marks={_LAST_RUN_KEY: None})
    return staged_writes[0].rows


def stage_history(warehouse: Warehouse, extracts: DataFrame) -> list[StagedWrite]:
    """Stage the updated history and the snapshots of ``extracts``. The history write comes first.

    Extracts may arrive out of order. Newer ones extend the open versions. If any predates the
    latest applied run, the history of every installation in ``extracts`` is rebuilt.
    """
    snapshots = _to_snapshot(extracts, "extracted_at")
    last_run = warehouse.mark(_LAST_RUN_KEY)
    run_micros = unix_micros("valid_from")
    is_late = bool_or(run_micros < last_run).alias("is_late")
    get_timing = cache(
        snapshots.agg(is_late, greatest(F.max(run_micros), lit(last_run))).first
    )

    def build_history() -> DataFrame:
        stored = warehouse.read(INSTALLATION_HISTORY)
        key = "installation_id"
        if last_run is None or not get_timing().is_late:
            return _apply_snapshots(stored, snapshots)
        affected_keys = snapshots.select(key).distinct()
        prior_snapshots = warehouse.read(SNAPSHOTS).unionByName(
            SNAPSHOTS.conform(stored)
        )
        all_snapshots = snapshots.unionByName(
            prior_snapshots.join(affected_keys, key, "left_semi")
        )
        return _apply_snapshots(
            stored.join(affected_keys, key, "left_anti"), all_snapshots
        )

    history_write, snapshot_write, compaction, (_, latest_run) = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.stage(INSTALLATION_HISTORY, build_history()),
        lambda: warehouse.stage_append(SNAPSHOTS, snapshots),
        lambda: warehouse.stage_compaction(SNAPSHOTS, lambda df: df.distinct()),
        lambda: get_timing(),
    )
    return [
        replace(history_write, marks={_LAST_RUN_KEY: latest_run}),
        snapshot_write,
        *compaction,
    ]


def update_history(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Apply one snapshot run per distinct ``extracted_at``, and return the published history."""
    staged_writes = stage_history(warehouse, extracts)
    warehouse.publish(*staged_writes)
    return staged_writes[0].rows


def _to_snapshot(register: DataFrame, time_col: str) -> DataFrame:
    renamed = register.withColumnsRenamed(
        {"name": "installation_name", time_col: "valid_from"}
    )
    return SNAPSHOTS.conform(renamed)


def _apply_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    return extend_history(
        history, snapshots, "installation_id", TRACKED_COLUMNS, "valid_from"
    )
