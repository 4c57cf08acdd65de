"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A hot key gets at most one salt bucket per this many rows, which limits replication on the
# other side of the join to the same ratio.
ROWS_PER_SALT = 128
# A key outside the ``KEYS_PER_TASK * tasks`` most frequent fills at most a quarter of a task.
KEYS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str | Column],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys in ``df``. Right and full joins are unsupported.

    If ``lookup`` is estimated to fit the broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise hot keys are salted by ``spread_by``, which should distinguish rows with the same
    key, and only their ``lookup`` rows are replicated. Pass precomputed ``counts`` (the key
    columns and ``count``) to skip the counting pass.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(key), how)
    salt_col = make_temp_column_name("salt", df, lookup)
    salt_count_col = f"{salt_col}_count"
    hash_col = f"{salt_col}_key"
    limit = KEYS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        (df.groupBy(*key).count() if counts is None else counts)
        .filter(col("count") > ROWS_PER_SALT)
        .select(xxhash64(*key).alias(hash_col), "count")
        .orderBy(desc("count"), hash_col)
        .limit(limit)
        .groupBy(hash_col)
        .agg(
            least(ceil(F.max("count") / ROWS_PER_SALT), lit(limit)).alias(
                salt_count_col
            )
        )
    )
    typed_key = [col(name).cast(df.schema[name].dataType) for name in key]
    num_salts = coalesce(salt_count_col, lit(1))

    def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
        hashed = side_df.withColumn(hash_col, xxhash64(*typed_key))
        hashed = hashed.join(broadcast(hot_keys), hash_col, "left")
        return hashed.withColumn(salt_col, salt_expr).drop(hash_col, salt_count_col)

    salted_df = add_salt(df, pmod(xxhash64(*spread_by), num_salts))
    salted_lookup = add_salt(
        lookup, explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [*key, salt_col], how).drop(salt_col)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def make_temp_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not a prefix of any column name in ``dfs``."""
    existing_cols = [name.lower() for df in dfs for name in df.columns]
    name = f"_{base_name}"
    while any(column.startswith(name) for column in existing_cols):
        name = f"_{name}"
    return name
