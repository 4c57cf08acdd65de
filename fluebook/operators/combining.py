"""Union DataFrames and filter one DataFrame by the keys of another."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from fluebook.operators.skew import fits_broadcast, salted_join, make_temp_column_name

# Number of 64-bit words in the Bloom filter. The false positive rate is 50% at 20 million keys.
_FILTER_CELLS = 1 << 19


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, prepending a ``label`` column with each row's source table."""
    return union_by_name(
        rows.select(lit(name).alias(label), "*") for name, rows in tables.items()
    )


def touched_by(rows: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``batch``, spreading hot keys across tasks."""
    batch_keys = batch.select(*key).distinct()
    if _needs_bloom_filter(rows, batch_keys):
        rows, _ = _split_by_bloom_filter(rows, batch, key)
    return salted_join(
        rows, batch_keys, key, "left_semi", spread_by=rows.columns
    ).select(rows.columns)


def untouched_by(rows: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that ``touched_by`` excludes. Assumes few rows per key."""
    batch_keys = batch.select(*key).distinct()
    candidates, *unmatched = (
        _split_by_bloom_filter(rows, batch, key)
        if _needs_bloom_filter(rows, batch_keys)
        else [rows]
    )
    return union_by_name(
        [
            candidates.join(batch_keys, list(key), "left_anti").select(rows.columns),
            *unmatched,
        ]
    )


def _needs_bloom_filter(rows: DataFrame, batch_keys: DataFrame) -> bool:
    """Check that a join would shuffle all ``rows`` and the key types match, so hashes agree."""
    return rows.select(
        batch_keys.columns
    ).dtypes == batch_keys.dtypes and not fits_broadcast(batch_keys)


def _split_by_bloom_filter(
    rows: DataFrame, batch: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``batch``.

    Broadcasts a bounded-size Bloom filter instead of the keys, so ``rows`` is not shuffled. A
    fuller filter yields more false positives, which affects performance but not correctness.
    """
    index_col = make_temp_column_name("cell", rows)
    mask_col = make_temp_column_name("mask", rows)
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    word_index = pmod(shiftright(key_hash, 12), lit(_FILTER_CELLS))
    shifts = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int") for offset in (0, 6)
    )
    first_bit, second_bit = (call_function("shiftleft", one, shift) for shift in shifts)
    key_bits = first_bit.bitwiseOR(second_bit)
    bloom_df = batch.groupBy(word_index.alias(index_col)).agg(
        bit_or(key_bits).alias(mask_col)
    )
    joined = rows.withColumn(index_col, word_index).join(
        broadcast(bloom_df), index_col, "left"
    )
    may_match = col(mask_col).bitwiseAND(key_bits).eqNullSafe(key_bits)
    return [
        joined.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    ]
