"""Query the quarantine table for recent rejects and for reports that now pass validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    expr,
    from_json,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from fluebook.operators.dedupe import keep_latest_report
from fluebook.operators.parsing import prevent_filter_pushdown
from fluebook.operators.validation import EMISSION_CONTRACT
from fluebook.sources.scratch import materialize
from fluebook.tables import EMISSIONS, REPORT_KEY

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def recent_rejects(rejects_df: DataFrame, count: int = 100) -> DataFrame:
    """Return the latest ``count`` rejects, numbered by ``position``; ties go to the higher id."""
    latest_df = rejects_df.orderBy(desc("_loaded_at"), desc("id")).limit(count)
    entry = struct("_loaded_at", "id", "source_table", "payload", "error")
    collected_df = latest_df.agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    return collected_df.select(posexplode("entries")).select(
        *(f"col.{name}" for name in rejects_df.columns), expr("pos + 1 AS position")
    )


def describe_rejects(rejects_df: DataFrame) -> DataFrame:
    """Return a load's rejects with their line number, installation id and failed column count."""
    source_fields = from_json("payload", "line_no bigint, installation_id string")
    return rejects_df.withColumn("origin", source_fields).select(
        "source_table",
        "origin.*",
        size(split("error", "; ")).alias("failed_columns"),
        "payload",
        "error",
        "_loaded_at",
    )


def parse_payloads(rejects_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse JSON payloads back into feed rows, using the reject id as ``line_no``.

    JSON strings and numbers are cast to string; other types and missing keys become null. All
    parsed columns are null if the payload is not exactly one JSON object.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in columns)
    # The parser ignores trailing content after the first value. Wrap the payload as the first
    # element of a two-element array to force it to be parsed in full.
    wrapped_payload = concat(lit("["), "payload", lit(", null]"))
    parsed = from_json(
        wrapped_payload, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
    )
    column_exprs = (f"""CASE WHEN size(objects) = 2
                 AND schema_of_variant(objects[0].{name}) RLIKE '^(STRING|BIGINT|DECIMAL|DOUBLE)'
            THEN CAST(objects[0].{name} AS STRING) END AS {name}""" for name in columns)
    return rejects_df.withColumn("objects", prevent_filter_pushdown(parsed)).selectExpr(
        "id AS line_no", *column_exprs
    )


def recoverable_reports(rejects_df: DataFrame, emissions_df: DataFrame) -> DataFrame:
    """Return the latest report per key among quarantined emission rows that now pass validation.

    ``reject_id`` identifies the quarantine row; ``already_stored`` is true if the key exists in
    ``emissions_df``.
    """
    emission_rejects_df = rejects_df.filter(
        col("source_table") == EMISSIONS.qualified_name
    )
    # Rebalance first: payloads compress into very few splits, and parsing them costs far more
    # than shuffling them.
    payloads_df = emission_rejects_df.select("id", "payload").hint("rebalance", "id")
    columns = list(EMISSION_CONTRACT.types)
    valid_df = EMISSION_CONTRACT.loadable(parse_payloads(payloads_df, columns))
    latest_df = materialize(keep_latest_report(valid_df))
    # Semi-join first to avoid shuffling the emissions table, provided few reports are recovered.
    stored_df = emissions_df.join(latest_df, REPORT_KEY, "left_semi").selectExpr(
        *REPORT_KEY, "true stored"
    )
    return latest_df.join(stored_df, REPORT_KEY, "left").selectExpr(
        *columns, "line_no AS reject_id", "stored IS NOT NULL AS already_stored"
    )
