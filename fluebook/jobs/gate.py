"""File-level validation: accept or reject each source file as a whole."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from fluebook.operators.validation import get_contract
from fluebook.session import run_in_parallel
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import Table


@dataclass(frozen=True)
class FeedValidationResult:
    """Per-file results, typed rows from the accepted files, and failure counts per check."""

    verdicts: DataFrame
    accepted_rows: DataFrame
    failure_counts: DataFrame


def accepted_rows_table(name: str) -> Table:
    """Return the staging table for the accepted rows of feed ``name``."""
    contract = get_contract(name)
    columns = {"line_no": "bigint", **contract.validated_types, "source_file": "string"}
    return Table(
        "staging", f"accepted_{name}", columns, ("line_no",), contract.table.nullable
    )


def failure_counts_table(name: str) -> Table:
    """Return the staging table for a feed's failure counts per column and check."""
    columns = {"column_name": "string", "check_name": "string", "failures": "bigint"}
    return Table(
        "staging", f"failed_checks_{name}", columns, ("column_name", "check_name")
    )


def validate_and_publish_feed(
    warehouse: Warehouse, name: str, feed: DataFrame
) -> FeedValidationResult:
    """Validate each file in a feed and publish the rows of the files that pass every check.

    The ``table_accepted`` column of ``verdicts`` is true if all files passed.
    """
    contract = get_contract(name)
    file_stats = materialize(contract.tally_files(feed))
    valid_files = file_stats.filter("failures = 0").select("source_file")
    accepted_df = contract.coerce(feed.join(valid_files, "source_file", "left_semi"))
    failure_counts = (
        file_stats.select(inline("by_check"))
        .groupBy("column_name", "check_name")
        .agg(F.sum("failures").alias("failures"))
    )
    staged_writes = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.stage(accepted_rows_table(name), accepted_df),
        lambda: warehouse.stage(failure_counts_table(name), failure_counts),
    )
    warehouse.publish(*staged_writes)
    file_results = file_stats.drop("by_check").withColumns(
        {
            "file_accepted": col("failures") == 0,
            "table_accepted": file_stats.agg(F.max("failures") == 0).scalar(),
        }
    )
    return FeedValidationResult(
        file_results, *(staged.rows for staged in staged_writes)
    )
