"""Deduplicate rows by key and detect duplicate keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from fluebook.functions.text import quoted
from fluebook.tables import REPORT_KEY

# When shuffling by key, a key's rows are split into chunks of this many consecutive line numbers.
LINES_PER_CHUNK = 1 << 16
# Maximum number of duplicate hashes worth collecting. A trillion distinct keys produce about
# 30,000 hash collisions.
_MAX_CANDIDATE_KEYS = 100_000


def deduplicate_by_max(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key. Null is a regular key value.

    Partial aggregation runs before the shuffle, so heavily duplicated keys do not cause skew.
    """
    value_cols = [quoted(name) for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        max_by(struct(*value_cols), order_by).alias("_kept")
    )
    return deduplicated.select(
        *(c if c in key else f"_kept.{quoted(c)}" for c in df.columns)
    )


def keep_last(
    df: DataFrame, key: Sequence[str], position_col: str = "line_no"
) -> DataFrame:
    """Keep the last row per key in input order."""
    return deduplicate_by_max(df, key, col(position_col))


def report_precedence(position_col: str = "line_no") -> Column:
    """Build a sort key for reports: by date, with null ranking highest, then by input order."""
    is_undated = isnull("reporting_date").alias("undated")
    return struct(is_undated, "reporting_date", position_col)


def keep_latest_report(reports: DataFrame, position_col: str = "line_no") -> DataFrame:
    """Keep the latest report per installation, year and activity.

    Falls back to input order if there is no ``reporting_date`` column.
    """
    if "reporting_date" not in reports.columns:
        return keep_last(reports, REPORT_KEY, position_col)
    return deduplicate_by_max(reports, REPORT_KEY, report_precedence(position_col))


def find_candidate_violations(
    df: DataFrame, key: Sequence[str], is_invalid: Column | bool = False
) -> tuple[int, DataFrame | None]:
    """Return the row count and the rows that may have a duplicate key or match ``is_invalid``.

    Only a 64-bit hash of each key is shuffled. The candidates are a superset of the actual
    violations, or ``None`` if there are no candidates.
    """
    hashed = df.withColumn("_hash", xxhash64(*key))
    is_candidate = (count("*") > 1) | bool_or(lit(is_invalid))
    per_hash = hashed.groupBy("_hash").agg(
        count("*").alias("rows"), is_candidate.alias("doubtful")
    )
    counts_df = per_hash.groupBy(when(col("doubtful"), col("_hash"))).agg(F.sum("rows"))
    counts = dict(counts_df.take(_MAX_CANDIDATE_KEYS + 1))
    if len(counts) > _MAX_CANDIDATE_KEYS:
        return df.count(), df
    if not (hashes := [key_hash for key_hash in counts if key_hash is not None]):
        return sum(counts.values()), None
    hashes_df = broadcast(df.sparkSession.createDataFrame(pa.table({"_hash": hashes})))
    return sum(counts.values()), hashed.join(hashes_df, "_hash", "left_semi").drop(
        "_hash"
    )


def line_chunk(lines_per_chunk: int = LINES_PER_CHUNK) -> Column:
    """Return an order-preserving salt: a later line never maps to an earlier chunk."""
    return expr(f"line_no div {int(lines_per_chunk)}")


def flag_duplicates(
    df: DataFrame, value: Column, flag_col: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose non-null ``value`` occurs more than once.

    Rows are counted and joined by value and line chunk to spread hot values across tasks.
    """
    salted = df.withColumns({"_value": value, "_chunk": line_chunk(lines_per_chunk)})
    duplicates = (
        salted.filter("_value IS NOT NULL")
        .groupBy("_value", "_chunk")
        .count()
        .withColumn(flag_col, F.sum("count").over(Window.partitionBy("_value")) > 1)
        .filter(flag_col)
        .drop("count")
    )
    joined = salted.join(duplicates, ["_value", "_chunk"], "left").drop(
        "_value", "_chunk"
    )
    return joined.withColumn(flag_col, isnotnull(flag_col))
