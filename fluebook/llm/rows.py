"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from fluebook.operators.skew import broadcast_if_small, make_temp_column_name
from fluebook.sources.scratch import materialize

_REPEATS_PER_ARRAY = 4096


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / lit(float(2**53))


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key_cols``, keeping all rows if they fit.

    Rows are pre-filtered within their partitions, so only about ``2 * max_rows`` are sorted.
    """
    sample_hash = uniform_hash(*key_cols)
    return (
        df.filter(sample_hash * df.count() < 2 * max_rows + 32)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``."""
    total = col(count_col).cast("bigint")
    chunk_starts = sequence(lit(0).cast("bigint"), total - 1, lit(_REPEATS_PER_ARRAY))
    chunks_df = df.filter(total > 0).withColumn(index_col, explode(chunk_starts))
    chunk_end = least(col(index_col) + _REPEATS_PER_ARRAY, total) - 1
    return chunks_df.withColumn(index_col, explode(sequence(col(index_col), chunk_end)))


def filter_kept_rows(
    docs: DataFrame, join_key: Column, decisions_df: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` retained by deduplication, with their columns unchanged.

    ``decisions_df`` has the columns ``handle`` (the join key) and ``kept`` for every row of
    ``docs``. Rows with the same key are interchangeable: one is retained if any is marked ``kept``.
    """
    key_col = make_temp_column_name("handle", docs)
    keyed_df = docs.withColumn(key_col, join_key)
    affected_keys = (
        decisions_df.groupBy(col("handle").alias(key_col))
        .agg(F.max("kept").alias("kept"), count("*").alias("copies"))
        .filter(~col("kept") | (col("copies") > 1))
        .transform(materialize)
    )
    retained_df = keyed_df.join(
        broadcast_if_small(affected_keys.select(key_col)), key_col, "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept").select(key_col)
    if not duplicate_keys.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys), key_col, "left_semi"
        )
        retained_df = retained_df.union(duplicates_df.dropDuplicates([key_col]))
    return retained_df.drop(key_col)
