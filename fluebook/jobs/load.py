"""Full loads: overwrite raw tables with incoming data."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit

from fluebook.errors import FeedRejected
from fluebook.jobs.quarantine import (
    with_pending_compaction,
    stage_entries,
    unloadable_entries,
)
from fluebook.operators.constraints import (
    count_cell_violations,
    count_violations,
    enforce_constraints,
)
from fluebook.operators.parsing import parse_columns
from fluebook.operators.validation import get_contract
from fluebook.plans.deliveries import parse_and_deduplicate_feed, with_lineage
from fluebook.session import run_in_parallel, started
from fluebook.sources.csv_archive import read_archived_feed
from fluebook.sources.csv_files import read_csv
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import COUNTRY_CODES, Table, source_table

logger = logging.getLogger(__name__)

# Number of leading rows checked to detect early that a feed has unloadable rows.
_PRECHECK_ROWS = 1000


def stage_checked(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    partitions: Collection[int] | None = None,
) -> tuple[StagedWrite, int]:
    """Stage rows, enforce constraints on the written files, and return the write and row count."""
    staged = warehouse.stage(table, rows, partitions)
    return staged, enforce_constraints(staged.rows, table)


def load_feeds(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    run_at: datetime,
    strict: bool = False,
    get_marks: Callable[[str], Mapping[str, Any]] = lambda name: {},
    unreadable: Mapping[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Overwrite each feed's raw table with its deduplicated rows, and return the row counts.

    Unloadable rows are quarantined, as are the ``unreadable`` entries for input that could not be
    read into a feed. With ``strict``, any failure raises ``FeedRejected`` and keeps the old table.

    Tables are staged in parallel but published in order, each atomically with its rejects and
    ``get_marks(name)``. If one fails, earlier tables stay published and later ones are skipped.
    """

    def stage(name: str) -> tuple[StagedWrite, int, list[StagedWrite]]:
        staged, count, rejects = _stage_feed(warehouse, name, feeds[name], run_at)
        if unreadable and name in unreadable and not unreadable[name].isEmpty():
            rejects.append(stage_entries(warehouse, unreadable[name], run_at))
        return staged, count, rejects

    counts = {}
    with started(warehouse.spark, *(partial(stage, name) for name in feeds)) as futures:
        for (name, feed), future in zip(feeds.items(), futures, strict=True):
            staged, counts[name], rejects = future.result()
            if strict:
                _raise_if_invalid(warehouse, name, feed, rejects)
            warehouse.publish(
                staged,
                *with_pending_compaction(warehouse, rejects),
                marks=get_marks(name),
            )
            logger.info(
                "loaded %d rows into %s", counts[name], staged.table.qualified_name
            )
    return counts


def load_archive(
    warehouse: Warehouse,
    archive: DataFrame,
    name: str,
    run_at: datetime,
    strict: bool = False,
    local_only: bool = True,
) -> int:
    """Overwrite a raw table with the best archived copy of each file; return the row count.

    Every record of a selected copy is loaded, superseded or quarantined. A file with no copy gets
    its own quarantine entry. With ``strict``, any such entry leaves the old table in place.
    """
    feed, unreadable = read_archived_feed(archive, name, local_only)
    return load_feeds(
        warehouse, {name: feed}, run_at, strict, unreadable={name: unreadable}
    )[name]


def load_country_codes(warehouse: Warehouse, source: DataFrame | str) -> int:
    """Overwrite the country lookup from a DataFrame or a CSV file with a header row.

    Values are loaded as is, so ``NA`` is not treated as null.
    """
    if isinstance(source, str):
        source = read_csv(warehouse.spark, source, list(COUNTRY_CODES.columns))
    count = enforce_constraints(source, COUNTRY_CODES)
    warehouse.replace(COUNTRY_CODES, source)
    return count


def try_store(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a table with typed rows, unmodified, unless they violate a constraint.

    Returns the ``violations`` per constraint, and whether the table was ``written``.
    """
    return _write_if_valid(warehouse, table, rows, count_violations(rows, table))


def try_store_feed(
    warehouse: Warehouse, name: str, feed: DataFrame, run_at: datetime
) -> DataFrame:
    """Parse a feed and store it like ``try_store``, with no contract checks or deduplication."""
    table = source_table(name)
    feed_table = table.without_lineage()
    parsed_df = with_lineage(parse_columns(feed, feed_table.columns), run_at)
    return _write_if_valid(
        warehouse, table, parsed_df, count_cell_violations(feed, feed_table)
    )


def _stage_feed(
    warehouse: Warehouse, name: str, feed: DataFrame, run_at: datetime
) -> tuple[StagedWrite, int, list[StagedWrite]]:
    """Stage a feed's table, count its rows, and stage its rejects. A valid feed is parsed once.

    An observation counts unloadable rows during the table write. If the precheck already finds
    one, the rejects are written in parallel instead of waiting for that count.
    """
    observation = Observation()

    def stage_table() -> tuple[StagedWrite, int]:
        parsed_df = with_lineage(
            parse_and_deduplicate_feed(name, feed, observation), run_at
        )
        return stage_checked(warehouse, source_table(name), parsed_df)

    def stage_rejects() -> list[StagedWrite]:
        return [stage_entries(warehouse, unloadable_entries(name, feed), run_at)]

    def stage_rejects_if_found(df: DataFrame) -> list[StagedWrite]:
        return [] if unloadable_entries(name, df).isEmpty() else stage_rejects()

    precheck = partial(stage_rejects_if_found, feed.coalesce(1).limit(_PRECHECK_ROWS))
    (staged, count), rejects = run_in_parallel(warehouse.spark, stage_table, precheck)
    if not rejects and not count:
        # Spark prunes a plan that turns out to be empty, which also drops the observation.
        rejects = stage_rejects_if_found(feed)
    elif not rejects and observation.get["unloadable"]:
        rejects = stage_rejects()
    return staged, count, rejects


def _write_if_valid(
    warehouse: Warehouse, table: Table, rows: DataFrame, violations: DataFrame
) -> DataFrame:
    report = materialize(violations.drop("row_count"))
    is_valid = report.filter("violations > 0").isEmpty()
    if is_valid:
        warehouse.replace(table, rows)
    return report.withColumn("written", lit(is_valid))


def _raise_if_invalid(
    warehouse: Warehouse, name: str, feed: DataFrame, rejects: list[StagedWrite]
) -> None:
    """Raise ``FeedRejected`` summarising any failures, after publishing rejects for debugging."""
    counts = (
        get_contract(name).failures(feed).groupBy("column_name", "check_name").count()
    )
    errors = sorted(
        f"{column} {check}: {count}" for column, check, count in counts.collect()
    )
    if rejects:
        warehouse.publish(*rejects)
        errors.append(
            f"unloadable rows: {sum(staged.rows.count() for staged in rejects)}"
        )
    if errors:
        raise FeedRejected(f"the {name} feed was rejected ({', '.join(errors)})")
