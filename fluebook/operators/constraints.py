"""Validate primary key, not-null and type constraints, which Parquet does not enforce."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from fluebook.errors import ConstraintViolation
from fluebook.functions.cells import is_missing
from fluebook.operators.dedupe import find_candidate_violations
from fluebook.operators.parsing import get_parsed_column, with_parsed
from fluebook.tables import Table


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of a table's constraints in a typed DataFrame.

    Returns one row per constraint with ``constraint_kind``, ``column_name``, ``violations`` and
    the input ``row_count``. For the primary key, each duplicated key counts as one violation.
    """
    dtypes = dict(df.dtypes)
    casts = {
        c: col(c).try_cast(dtype)
        for c, dtype in table.columns.items()
        if dtypes[c] != dtype
    }
    return _aggregate_violations(df, table, casts, isnull)


def count_cell_violations(raw_df: DataFrame, table: Table) -> DataFrame:
    """Like ``count_violations``, for raw strings where ``NA`` is missing and ``2019.0`` a year."""
    parsed_cols = {name: get_parsed_column(name) for name in table.columns}
    return _aggregate_violations(
        with_parsed(raw_df, table.columns), table, parsed_cols, is_missing
    )


def enforce_constraints(df: DataFrame, table: Table) -> int:
    """Return the row count, or raise ``ConstraintViolation`` listing every violated constraint.

    If the column types already match the schema, rows are prefiltered by key hash so that only
    hashes are shuffled. The exact check then runs on rows with a duplicate hash or missing value.
    """
    row_count, candidates = None, df
    if table.columns.items() <= dict(df.dtypes).items():
        missing_required = expr(
            " OR ".join(f"{name} IS NULL" for name in table.required)
        )
        row_count, candidates = find_candidate_violations(
            df, table.key, missing_required
        )
        if candidates is None:
            return row_count
    report = count_violations(candidates, table).collect()
    failures = [
        f"{row.constraint_kind} of {row.column_name} ({row.violations})"
        for row in report
        if row.violations
    ]
    if failures:
        raise ConstraintViolation(
            f"{table.qualified_name} would break {', '.join(failures)}"
        )
    return row_count or report[0].row_count


def _aggregate_violations(
    df: DataFrame,
    table: Table,
    casts: Mapping[str, Column],
    null_check: Callable[[str], Column],
) -> DataFrame:
    """Count all violations in a single scan, aggregating per key and then globally.

    ``casts`` maps each column that does not yet have its storage type to its typed expression.
    """
    checks = {("not_null", name): null_check(name) for name in table.required}
    for name in (name for name, dtype in table.columns.items() if dtype != "string"):
        cast_failed = (
            isnull(casts[name]) & ~null_check(name) if name in casts else lit(False)
        )
        checks["type", name] = cast_failed

    key_cols = (
        casts[name].alias(name) if name in casts else name for name in table.key
    )
    key_counts = df.groupBy(*key_cols).agg(
        count("*").alias("_copies"),
        *(
            count_if(check).alias(f"_{kind}_{name}")
            for (kind, name), check in checks.items()
        ),
    )
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    totals = {
        (kind, name): f"coalesce(sum(_{kind}_{name}), 0)" for kind, name in checks
    }
    totals["primary_key", "key"] = f"count_if(_copies > 1 AND {key_not_null})"
    structs = ", ".join(
        f"struct('{kind}' AS constraint_kind, '{name}' AS column_name, {total} AS violations)"
        for (kind, name), total in totals.items()
    )
    summary = key_counts.selectExpr(
        f"array({structs}) AS lines", "coalesce(sum(_copies), 0) AS rows"
    )
    return summary.selectExpr("inline(lines)", "rows AS row_count")
