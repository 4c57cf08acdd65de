"""Full refresh: rebuild the warehouse from one delivery, or resume an interrupted refresh.

A delivery maps ``installations``, ``emissions`` and ``allowances`` to their feeds and
``country_codes`` to the lookup. Tables missing from the delivery keep their existing rows.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fluebook import tables
from fluebook.functions.instants import to_utc
from fluebook.jobs.alerts import Alert, alerting, log_alert
from fluebook.jobs.build import build_models
from fluebook.jobs.load import load_country_codes, load_feeds
from fluebook.operators.combining import union_with_label
from fluebook.plans.outlook import Outlook
from fluebook.session import run_in_parallel
from fluebook.sources.warehouse import Warehouse

_REFRESH_CHECKPOINT_KEY = "unfinished_refresh"

# Maps each table in the control totals to the column to sum, or None for a row count only.
_CONTROL_TOTALS = {
    tables.INSTALLATIONS: None,
    tables.EMISSIONS: "verified_tonnes",
    tables.ALLOWANCES: "allocated_tonnes",
    tables.COUNTRY_CODES: None,
    tables.REJECTED_ROWS: None,
    tables.COUNTRY_MART: "total_emissions_tonnes",
    tables.SECTOR_MART: "total_emissions_tonnes",
    tables.TOP_EMITTER_MART: "total_emissions_tonnes",
    tables.COMPLIANCE_MART: "verified_tonnes",
    tables.FORECAST_MART: "forecast_tonnes",
    tables.ANOMALY_MART: "total_emissions_tonnes",
}


def refresh(
    warehouse: Warehouse,
    delivery: Mapping[str, DataFrame],
    run_at: datetime,
    strict: bool = False,
    raw_only: bool = False,
    alert: Alert = log_alert,
) -> dict[str, int]:
    """Load the delivery and, unless ``raw_only``, rebuild the models, forecasts and anomalies.

    By default bad rows are quarantined and failed data tests are only recorded; ``strict`` fails
    on either. Any failure triggers ``alert``. Returns the row counts of the loaded tables and of
    the forecast and anomaly marts.
    """
    feed_tables = {
        tables.source_table(name)
        for name in delivery
        if name != tables.COUNTRY_CODES.name
    }
    checkpoint = {
        "run_at": to_utc(run_at).isoformat(),
        "strict": strict,
        "raw_only": raw_only,
        "pending": [
            name for name, table in tables.SOURCE_TABLES.items() if table in feed_tables
        ],
    }
    warehouse.publish(marks={_REFRESH_CHECKPOINT_KEY: checkpoint})
    return resume_refresh(warehouse, delivery, alert)


def resume_refresh(
    warehouse: Warehouse, delivery: Mapping[str, DataFrame], alert: Alert = log_alert
) -> dict[str, int]:
    """Resume the last refresh, given the same delivery. Does nothing if it already finished.

    Settings and progress are read from the stored checkpoint. Feeds that were already loaded are
    skipped, so no row is quarantined twice.
    """
    checkpoint = warehouse.mark(_REFRESH_CHECKPOINT_KEY)
    if checkpoint is None:
        return {}
    run_at = datetime.fromisoformat(checkpoint["run_at"])
    pending = checkpoint["pending"]

    def load_lookup() -> dict[str, int]:
        name = tables.COUNTRY_CODES.name
        return (
            {name: load_country_codes(warehouse, delivery[name])}
            if name in delivery
            else {}
        )

    def load_pending() -> dict[str, int]:
        feeds = {name: delivery[name] for name in pending}
        return load_feeds(
            warehouse, feeds, run_at, checkpoint["strict"], get_checkpoint_after
        )

    def get_checkpoint_after(name: str) -> dict[str, dict]:
        return {
            _REFRESH_CHECKPOINT_KEY: {
                **checkpoint,
                "pending": pending[pending.index(name) + 1 :],
            }
        }

    with alerting("refresh", alert):
        feed_counts, lookup_counts = run_in_parallel(
            warehouse.spark, load_pending, load_lookup
        )
        counts = lookup_counts | feed_counts
        if not checkpoint["raw_only"]:
            build_models(warehouse, run_at, checkpoint["strict"], Outlook())
            counts |= {
                table.name: warehouse.read(table).count()
                for table in tables.FORECAST_AND_ANOMALY_MARTS
            }
        warehouse.publish(marks={_REFRESH_CHECKPOINT_KEY: None})
    return counts


def compute_control_totals(
    warehouse: Warehouse,
    target_tables: Sequence[tables.Table] = tuple(_CONTROL_TOTALS),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_count`` and ``total_tonnes`` of published tables, to sanity-check a run."""

    def aggregate(table: tables.Table) -> DataFrame:
        tonnes = F.sum(_CONTROL_TOTALS[table] or lit(None).cast("double"))
        grouped = warehouse.read(table).groupBy(*group_cols)
        return grouped.agg(count("*").alias("row_count"), tonnes.alias("total_tonnes"))

    return union_with_label(
        "table_name", {table.name: aggregate(table) for table in target_tables}
    )
