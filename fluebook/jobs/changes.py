"""Apply the upstream change log (CDC) incrementally, without a full rebuild.

Processing is idempotent and order-independent, so batches may be replayed or arrive out of order.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from fluebook.jobs import rollups
from fluebook.jobs.alerts import Alert, alerting, log_alert
from fluebook.jobs.build import stage_outlook
from fluebook.operators.combining import union_with_label, untouched_by
from fluebook.plans import changes as log
from fluebook.plans.deliveries import with_lineage
from fluebook.session import run_in_parallel
from fluebook.sources.buckets import BatchScope
from fluebook.sources.scratch import materialize
from fluebook.sources.upserts import UpsertTable, View
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import (
    COUNTRY_CODES,
    COUNTRY_MART,
    EMISSIONS,
    MODEL_INPUTS,
    REPORT_KEY,
    Table,
)

CURRENT_EMISSIONS = UpsertTable(
    log.EMISSION_VERSIONS,
    log.deciding_versions,
    view=View(
        "current_emissions",
        "last_change_id DESC NULLS LAST",
        "verified_tonnes IS NOT NULL",
    ),
)
# The ``_source_file`` value for raw emission rows written from the change log.
CHANGE_LOG_SOURCE = "emission_changes"
_TRACKED_TABLES_KEY = "raw_tables_followed"


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, start_from: DataFrame | None = None
) -> DataFrame:
    """Upsert a batch of changes and return the current emissions.

    On the first batch, pass the loaded emissions as the initial snapshot in ``start_from``.
    """
    versions_df = log.versions_from_changes(changes)
    if start_from is not None:
        if warehouse.has(CURRENT_EMISSIONS.table):
            raise ValueError("the current emissions have been started already")
        versions_df = versions_df.unionByName(log.versions_from_emissions(start_from))
    warehouse.publish(*CURRENT_EMISSIONS.stage(warehouse, versions_df))
    if warehouse.catalog.has_namespaces():
        CURRENT_EMISSIONS.expose(warehouse)
    return current_emissions(warehouse)


def current_emissions(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each non-deleted report, with its ``last_change_id``."""
    return CURRENT_EMISSIONS.read(warehouse).filter("verified_tonnes IS NOT NULL")


def init_incremental_refresh(warehouse: Warehouse, run_at: datetime) -> None:
    """Publish marts, forecast and anomalies from the current raw tables and reset the CDC state."""
    if missing := [table.name for table in MODEL_INPUTS if not warehouse.has(table)]:
        raise LookupError(
            f"{warehouse.folder.path} has no {', '.join(missing)}; load them first"
        )
    raw_folders = _get_raw_folders(warehouse)
    raw_tables = {table.name: warehouse.read(table) for table in MODEL_INPUTS}
    staged_writes = _build_rollup_state(warehouse).stage_start(raw_tables)
    outlook_writes = _stage_outlook_from_drafts(warehouse, staged_writes, run_at)
    warehouse.publish(
        *staged_writes, *outlook_writes, marks={_TRACKED_TABLES_KEY: raw_folders}
    )


def refresh_from_changes(
    warehouse: Warehouse, changes: DataFrame, run_at: datetime, alert: Alert = log_alert
) -> None:
    """Atomically apply a batch to the raw emissions, the four marts, the forecast and anomalies.

    The marts are updated from the affected installation-years. The raw table is partitioned by
    year, so every partition with an effective change is rewritten. The first batch after a load
    calls ``init_incremental_refresh``. A failure calls ``alert``, and the batch is safe to retry.
    """
    with alerting("refresh from changes", alert):
        if warehouse.mark(_TRACKED_TABLES_KEY) != _get_raw_folders(warehouse):
            init_incremental_refresh(warehouse, run_at)
        state = _build_rollup_state(warehouse)
        raw_folders = warehouse.mark(_TRACKED_TABLES_KEY)
        staged_writes = state.stage_changes(changes)
        if not staged_writes[0].partitions:
            return
        emissions_write, outlook_writes = run_in_parallel(
            warehouse.spark,
            lambda: _stage_changed_emissions(state, staged_writes[0], run_at),
            lambda: _stage_outlook_from_drafts(warehouse, staged_writes, run_at),
        )
        raw_folders[EMISSIONS.name] = emissions_write.applied_to(
            raw_folders[EMISSIONS.name]
        )
        warehouse.publish(
            emissions_write,
            *staged_writes,
            *outlook_writes,
            marks={_TRACKED_TABLES_KEY: raw_folders},
        )


@dataclass(frozen=True)
class IncrementalMart:
    """A single mart that is maintained incrementally from the change log.

    ``emissions`` and ``installations`` are its read-only base tables. If they are reloaded, the
    mart rejects changes until ``start`` is called again.
    """

    warehouse: Warehouse
    rollup: rollups.Rollup
    emissions: DataFrame
    installations: DataFrame

    @classmethod
    def of_countries(
        cls,
        warehouse: Warehouse,
        emissions: DataFrame,
        installations: DataFrame,
        lookup: DataFrame,
    ) -> "IncrementalMart":
        """Create the incremental country mart, with names and populations from ``lookup``."""
        return cls(warehouse, rollups.countries(lookup), emissions, installations)

    @classmethod
    def of_sectors(
        cls, warehouse: Warehouse, emissions: DataFrame, installations: DataFrame
    ) -> "IncrementalMart":
        """Create the incremental sector mart."""
        return cls(warehouse, rollups.SECTORS, emissions, installations)

    @property
    def mart(self) -> Table:
        return self.rollup.mart

    @property
    def is_started(self) -> bool:
        return self.warehouse.mark(self._state.name) is not None

    def start(self) -> None:
        """Publish the initial mart from the base tables and reset the CDC state."""
        staged_writes, fingerprint = run_in_parallel(
            self.warehouse.spark,
            lambda: self._state.stage_start(self._raw),
            lambda: self._basis,
        )
        self.warehouse.publish(*staged_writes, marks={self._state.name: fingerprint})

    def stage(self, changes: DataFrame) -> list[StagedWrite]:
        """Stage the writes for a batch of changes, to be published atomically."""
        if self.warehouse.mark(self._state.name) != self._basis:
            raise RuntimeError(
                f"{self.mart.name} must be started from these very tables first"
            )
        return self._state.stage_changes(changes)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Apply a batch of changes atomically and return the updated mart."""
        self.warehouse.publish(*self.stage(changes))
        return self.warehouse.read(self.mart)

    @property
    def _raw(self) -> dict[str, DataFrame]:
        return {"emissions": self.emissions, "installations": self.installations}

    @cached_property
    def _basis(self) -> dict[str, list]:
        """Row count and latest load time of each base table, used to detect reloads."""
        aggregates = count("*"), F.max(unix_micros("_loaded_at"))
        stats_df = union_with_label(
            "input", {name: df.agg(*aggregates) for name, df in self._raw.items()}
        )
        return {
            name: [row_count, loaded_at]
            for name, row_count, loaded_at in stats_df.collect()
        }

    @cached_property
    def _state(self) -> rollups.RollupState:
        return rollups.RollupState(
            self.warehouse, f"live_{self.mart.name}", [self.rollup]
        )


def _get_raw_folders(warehouse: Warehouse) -> dict[str, list[str]]:
    return {table.name: warehouse.folders(table) for table in MODEL_INPUTS}


def _build_rollup_state(warehouse: Warehouse) -> rollups.RollupState:
    country_rollup = rollups.countries(warehouse.read(COUNTRY_CODES))
    other_rollups = [rollups.SECTORS, rollups.TOP_EMITTERS, rollups.COMPLIANCE]
    return rollups.RollupState(warehouse, "followed", [country_rollup, *other_rollups])


def _stage_outlook_from_drafts(
    warehouse: Warehouse, staged_writes: list[StagedWrite], run_at: datetime
) -> list[StagedWrite]:
    country_df = next(
        write.rows for write in staged_writes if write.table is COUNTRY_MART
    )
    return [write for write, _ in stage_outlook(warehouse, country_df, run_at)]


def _stage_changed_emissions(
    state: rollups.RollupState, batch: StagedWrite, run_at: datetime
) -> StagedWrite:
    """Stage a rewrite of the raw emissions year partitions that have newer versions in the batch."""
    warehouse = state.warehouse
    # Versions from the initial load predate every change, so only compare against prior changes.
    existing_df = BatchScope(warehouse, REPORT_KEY, batch).read_around(
        state.versions.table
    )
    applied_df = existing_df.filter("last_change_id IS NOT NULL")
    latest_ids_df = applied_df.groupBy(*REPORT_KEY).agg(
        F.max("last_change_id").alias("seen_id")
    )
    joined_df = batch.rows.join(latest_ids_df, REPORT_KEY, "left")
    new_versions_df = materialize(
        joined_df.filter("seen_id IS NULL OR last_change_id > seen_id")
    )
    years = [row.year for row in new_versions_df.select("year").distinct().collect()]
    unchanged_df = untouched_by(
        warehouse.read(EMISSIONS, years), new_versions_df, REPORT_KEY
    )
    upserts_df = with_lineage(
        new_versions_df.filter("verified_tonnes IS NOT NULL"), run_at, CHANGE_LOG_SOURCE
    )
    return warehouse.stage(
        EMISSIONS, unchanged_df.unionByName(EMISSIONS.conform(upserts_df)), years
    )
