"""Incremental loads of raw tables: append new keys, upsert reports, or backfill one year."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fluebook.functions.cells import parse_as
from fluebook.jobs.load import stage_checked
from fluebook.plans.deliveries import (
    parse_and_deduplicate_feed,
    merge_reports,
    with_lineage,
)
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import EMISSIONS, source_table

# Files written by a merge also record the action taken on each row; other readers skip that column.
_MERGED_EMISSIONS = replace(
    EMISSIONS, columns={**EMISSIONS.columns, "action": "string"}
)


def append_new_rows(
    warehouse: Warehouse, name: str, feed: DataFrame, run_at: datetime
) -> int:
    """Append feed rows whose key is not yet in the raw table, and return the number appended."""
    table = source_table(name)
    new_rows = parse_and_deduplicate_feed(name, feed).join(
        warehouse.read(table), list(table.key), "left_anti"
    )
    staged = warehouse.stage_append(table, with_lineage(new_rows, run_at))
    appended_count = staged.rows.count()
    if appended_count:
        warehouse.publish(staged)
    return appended_count


def upsert_reports(
    warehouse: Warehouse,
    feed: DataFrame,
    run_at: datetime,
    base_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert a feed into the raw emissions; a stale report never overwrites a newer one.

    Only the year partitions in the feed are rewritten. If ``base_df`` is given, the feed is merged
    into it instead and the result overwrites the table. Returns the whole table with the
    ``action`` taken on each row.
    """
    incoming_df = with_lineage(parse_and_deduplicate_feed(EMISSIONS.name, feed), run_at)
    if base_df is not None:
        return warehouse.replace(_MERGED_EMISSIONS, merge_reports(base_df, incoming_df))

    incoming_df = materialize(incoming_df)
    years = [row.year for row in incoming_df.select("year").distinct().collect()]
    merged_df = merge_reports(warehouse.read(EMISSIONS, years), incoming_df)
    staged = warehouse.stage(_MERGED_EMISSIONS, merged_df, years)
    warehouse.publish(staged)
    untouched_df = warehouse.read(EMISSIONS).filter(~col("year").isin(years))
    return staged.rows.unionByName(untouched_df.withColumn("action", lit("untouched")))


def backfill_year(
    warehouse: Warehouse, feed: DataFrame, year: int, run_at: datetime
) -> int:
    """Overwrite one year of the raw emissions with the feed's rows for it, even if there are none.

    All other partitions are left untouched. Returns the year's new row count.
    """
    year_feed = feed.filter(parse_as("year", "int") == year)
    parsed_df = with_lineage(
        parse_and_deduplicate_feed(EMISSIONS.name, year_feed), run_at
    )
    staged, count = stage_checked(warehouse, EMISSIONS, parsed_df, partitions=[year])
    warehouse.publish(staged)
    return count
