"""Build slowly changing dimension (SCD) Type 2 history from repeated table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from fluebook.functions.text import surrogate_key_sql


def extend_history(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Merge any number of new snapshots into an SCD Type 2 history in a single pass.

    A new key opens a version. A change in any of ``tracked_cols`` closes the current version and
    opens the next; untracked columns keep the values from the start of the version. A key missing
    from a snapshot stays open. ``history`` has the snapshot columns plus ``version_no``,
    ``valid_from``, ``valid_to``, ``updated_at`` and ``scd_id``.

    Each key's window partition holds one row per snapshot, and closed versions are not shuffled.
    """
    updates = snapshots.withColumnRenamed(time_col, "valid_from").distinct()
    current_versions = history.filter("valid_to IS NULL").select(
        *updates.columns, "version_no"
    )
    key_window = Window.partitionBy(key).orderBy(
        asc_nulls_last("_stored_no"), "valid_from"
    )
    tracked_values = struct(*tracked_cols)
    base_version_no = coalesce(first("_stored_no").over(key_window), lit(1))
    versions = (
        current_versions.withColumnRenamed("version_no", "_stored_no")
        .unionByName(updates, allowMissingColumns=True)
        .withColumn(
            "_opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .filter("_opens")
        .withColumns(
            {
                "version_no": base_version_no + row_number().over(key_window) - 1,
                "valid_to": lead("valid_from").over(key_window),
                "updated_at": col("valid_from"),
            }
        )
        .withColumn(
            "scd_id",
            expr(surrogate_key_sql(key, "version_no", "unix_micros(valid_from)")),
        )
    )
    return history.filter("valid_to IS NOT NULL").unionByName(
        versions.select(*history.columns)
    )


def attribute_changes(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row for each tracked column that changed between a key's consecutive snapshots.

    Adds ``attribute``, ``previous_<time_col>``, ``old_value`` and ``new_value``. Duplicate rows do
    not affect the result, but all rows of a key go to one task, so deduplicate heavily duplicated
    input first.
    """
    key_window = Window.partitionBy(key).orderBy(time_col)
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col(f"_before.{time_col}").alias(f"previous_{time_col}"),
            col(f"_before.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    )
    return (
        snapshots.withColumn(
            "_before", lag(struct(time_col, *tracked_cols)).over(key_window)
        )
        .filter("_before IS NOT NULL")
        .select(key, time_col, inline(array(*comparisons)))
        .filter("old_value IS DISTINCT FROM new_value")
    )
