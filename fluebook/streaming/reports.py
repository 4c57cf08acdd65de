"""Streaming jobs that ingest emission reports and match them with allowances.

No watermarks are used: the latest report is chosen by date and line number, however late it arrives.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fluebook.jobs.quarantine import with_pending_compaction, stage_rejects
from fluebook.operators.cleaning import standing_rows
from fluebook.operators.combining import union_with_label
from fluebook.operators.validation import ALLOWANCE_CONTRACT, EMISSION_CONTRACT
from fluebook.plans.compliance import find_shortfalls
from fluebook.session import run_in_parallel
from fluebook.sources.buckets import BatchScope, bucketed_table, with_bucket
from fluebook.sources.upserts import UpsertTable, View
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, publish_stream
from fluebook.tables import ALLOWANCES, EMISSIONS, INSTALLATION_YEAR_KEY, Table


def _latest_records_table(source: Table) -> UpsertTable:
    """Define a bucketed state table that holds the latest record for each key of a feed."""
    columns = {**source.without_lineage().columns, "line_no": "bigint"}
    table = bucketed_table(
        "state", f"standing_{source.name}", columns, source.key, source.nullable
    )
    return UpsertTable(table, partial(standing_rows, source.name))


INGESTED_REPORTS = UpsertTable(
    Table(
        "staging",
        "ingested_report_versions",
        {
            **EMISSIONS.without_lineage().columns,
            "line_no": "bigint",
            "_source_file": "string",
        },
        EMISSIONS.key,
        EMISSIONS.nullable,
        partition_column="year",
    ),
    partial(standing_rows, EMISSIONS.name),
    view=View("ingested_reports", "reporting_date DESC NULLS FIRST, line_no DESC"),
)
MATCHED_REPORTS = _latest_records_table(EMISSIONS)
MATCHED_ALLOWANCES = _latest_records_table(ALLOWANCES)
SHORTFALLS = bucketed_table(
    "mart",
    "mart_shortfalls",
    {
        "installation_id": "string",
        "year": "int",
        "verified_tonnes": "double",
        "allocated_tonnes": "double",
        "surrendered_tonnes": "double",
        "shortfall_tonnes": "double",
    },
    INSTALLATION_YEAR_KEY,
)


def ingest_reports(
    feed: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> StreamingQuery:
    """Upsert incoming reports into ``INGESTED_REPORTS`` and quarantine each invalid row once."""

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        reports_df = EMISSION_CONTRACT.loadable(batch_df).withColumnRenamed(
            "source_file", "_source_file"
        )
        upserts, rejects = run_in_parallel(
            warehouse.spark,
            lambda: INGESTED_REPORTS.stage(warehouse, reports_df),
            lambda: stage_rejects(warehouse, {EMISSIONS.name: batch_df}, clock()),
        )
        return [*upserts, *with_pending_compaction(warehouse, rejects)]

    return publish_stream(feed, warehouse, "ingest_reports", stage_batch, trigger)


def match_compliance(
    emission_feed: DataFrame,
    allowance_feed: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain ``SHORTFALLS``, the installation-years that surrendered less than they emitted.

    Either side may arrive first, and a correction may add or retract a row, which a stream-stream
    join cannot do. Each micro-batch recomputes only the affected installation-years.
    """
    feeds_by_side = {
        "reports": emission_feed.select("line_no", *EMISSION_CONTRACT.types),
        "allowances": allowance_feed.select("line_no", *ALLOWANCE_CONTRACT.types),
    }
    combined_df = union_with_label("side", feeds_by_side)

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        reports_df = EMISSION_CONTRACT.loadable(
            batch_df.filter(col("side") == "reports")
        )
        allowances_df = ALLOWANCE_CONTRACT.loadable(
            batch_df.filter(col("side") == "allowances")
        )
        report_writes, allowance_writes = run_in_parallel(
            warehouse.spark,
            lambda: MATCHED_REPORTS.stage(
                warehouse, with_bucket(warehouse, reports_df)
            ),
            lambda: MATCHED_ALLOWANCES.stage(
                warehouse, with_bucket(warehouse, allowances_df)
            ),
        )
        shortfall_write = _stage_shortfalls(
            warehouse, report_writes[0], allowance_writes[0]
        )
        return [*report_writes, *allowance_writes, shortfall_write]

    return publish_stream(
        combined_df, warehouse, "match_compliance", stage_batch, trigger
    )


def _stage_shortfalls(
    warehouse: Warehouse, reports: StagedWrite, allowances: StagedWrite
) -> StagedWrite:
    scope = BatchScope(warehouse, INSTALLATION_YEAR_KEY, reports, allowances)

    def get_latest_records(state: UpsertTable, batch: StagedWrite) -> DataFrame:
        if not warehouse.has(state.table):
            return batch.rows
        return state.combine(scope.read(state.table).unionByName(batch.rows))

    latest_dfs = get_latest_records(MATCHED_ALLOWANCES, allowances), get_latest_records(
        MATCHED_REPORTS, reports
    )
    return scope.stage(SHORTFALLS, find_shortfalls(*latest_dfs))
