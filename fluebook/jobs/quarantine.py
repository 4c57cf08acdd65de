"""Write rejected rows to the quarantine (dead-letter) table and replay the recoverable ones."""

from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    raise_error,
    row_number,
    when,
    xxhash64,
)

from fluebook.functions.instants import timestamp_literal
from fluebook.functions.text import row_as_json
from fluebook.operators.combining import union_by_name
from fluebook.operators.validation import get_contract
from fluebook.plans.rejects import recoverable_reports
from fluebook.session import run_in_parallel
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import EMISSIONS, REJECTED_ROWS, Table, source_table

RECOVERED_REPORTS = Table(
    "staging",
    "recovered_emissions",
    {**EMISSIONS.without_lineage().columns, "reject_id": "bigint"},
    key=EMISSIONS.key,
    nullable=EMISSIONS.nullable,
)

# Each write reserves an ID range and interleaves it across hash partitions (the ``lane`` column),
# so tasks can assign IDs independently.
_IDS_PER_WRITE = 1 << 40
_MAX_WRITE_PARTITIONS = 1 << 14
_LAST_RESERVED_ID_KEY = "quarantine_last_reserved_id"


def unloadable_entries(name: str, feed: DataFrame) -> DataFrame:
    """Return the ``source_table``, ``payload`` and ``error`` of each unloadable row in a feed."""
    source = lit(source_table(name).qualified_name)
    return get_contract(name).unloadable(feed).withColumn("source_table", source)


def stage_entries(
    warehouse: Warehouse, entries: DataFrame, run_at: datetime
) -> StagedWrite:
    """Stage entries with unique IDs, which stay reserved even if the write is never published."""
    max_stored_id = 0
    if warehouse.mark(_LAST_RESERVED_ID_KEY) is None and warehouse.has(REJECTED_ROWS):
        max_stored_id = warehouse.read(REJECTED_ROWS).agg(F.max("id")).first()[0] or 0
    last_id = warehouse.update_mark(
        _LAST_RESERVED_ID_KEY,
        lambda previous_id: (previous_id or max_stored_id) + _IDS_PER_WRITE,
    )
    row_num = (
        row_number().over(Window.partitionBy("lane").orderBy("hash")).cast("bigint")
    )
    entry_id = (
        last_id
        - _IDS_PER_WRITE
        + 1
        + (row_num - 1) * _MAX_WRITE_PARTITIONS
        + col("lane")
    )
    overflow_error = raise_error("too many entries for one write to the quarantine")
    entries_with_ids = (
        entries.withColumn("hash", xxhash64("payload"))
        .withColumn("lane", pmod("hash", lit(_MAX_WRITE_PARTITIONS)))
        .withColumns({"id": entry_id, "_loaded_at": timestamp_literal(run_at)})
        .withColumn(
            "id", when(col("id") <= last_id, col("id")).otherwise(overflow_error)
        )
    )
    return warehouse.stage_append(REJECTED_ROWS, entries_with_ids)


def stage_rejects(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], run_at: datetime
) -> list[StagedWrite]:
    """Stage an entry for each unloadable row of each feed. Nothing is written for a valid feed."""
    return _stage_unless_empty(
        warehouse, map(unloadable_entries, feeds, feeds.values()), run_at
    )


def with_pending_compaction(
    warehouse: Warehouse, rejects: Collection[StagedWrite]
) -> list[StagedWrite]:
    """Stage any pending compaction and prepend it to ``rejects``, unless ``rejects`` is empty."""
    return [*warehouse.stage_compaction(REJECTED_ROWS), *rejects] if rejects else []


def quarantine_unloadable(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], run_at: datetime
) -> DataFrame:
    """Append the unloadable rows of the feeds to the quarantine, and return the new entries."""
    return _publish(warehouse, stage_rejects(warehouse, feeds, run_at))


def quarantine(
    warehouse: Warehouse, df: DataFrame, source: str, error: str, run_at: datetime
) -> DataFrame:
    """Quarantine all rows of ``df`` with the same ``error``, and return the new entries."""
    entries = df.select(
        lit(source).alias("source_table"),
        row_as_json(df.columns).alias("payload"),
        lit(error).alias("error"),
    )
    return _publish(warehouse, _stage_unless_empty(warehouse, [entries], run_at))


def replay_rejects(
    warehouse: Warehouse, rejected: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Return the recoverable quarantined reports and publish those missing from ``emissions``."""
    recovered = materialize(recoverable_reports(rejected, emissions))
    warehouse.replace(RECOVERED_REPORTS, recovered.filter("NOT already_stored"))
    return recovered


def _stage_unless_empty(
    warehouse: Warehouse, entry_dfs: Iterable[DataFrame], run_at: datetime
) -> list[StagedWrite]:
    def stage(entries: DataFrame) -> StagedWrite | None:
        return None if entries.isEmpty() else stage_entries(warehouse, entries, run_at)

    staged_writes = run_in_parallel(
        warehouse.spark, *(partial(stage, df) for df in entry_dfs)
    )
    return [staged for staged in staged_writes if staged]


def _publish(warehouse: Warehouse, staged_writes: list[StagedWrite]) -> DataFrame:
    if not staged_writes:
        return REJECTED_ROWS.empty(warehouse.spark)
    warehouse.publish(*with_pending_compaction(warehouse, staged_writes))
    return union_by_name(staged.rows for staged in staged_writes)
