"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from fluebook.tables import LINEAGE_COLUMNS, Table, source_table

NOW = datetime(2025, 4, 14, 6, tzinfo=UTC)
EARLIER = datetime(2025, 1, 6, 6, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(ddl: str, rows) -> pa.Table:
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def create_stored_df(spark: SparkSession, table: Table, rows) -> DataFrame:
    """Create a DataFrame with the schema of ``table``, adding default lineage values if needed."""
    lineage = (
        (EARLIER, "earlier.csv")
        if LINEAGE_COLUMNS.keys() <= table.columns.keys()
        else ()
    )
    return create_df(spark, table.ddl, [(*row, *lineage) for row in rows])


def feed(
    spark: SparkSession, table_name: str, rows, files: list[str] | None = None
) -> DataFrame:
    """Create a feed DataFrame from rows of raw strings, with line numbers starting at 1."""
    columns_ddl = ", ".join(
        f"{column} string"
        for column in source_table(table_name).without_lineage().columns
    )
    lines = enumerate(zip(rows, files or ["feed.csv"] * len(rows), strict=True), 1)
    numbered_rows = [(line_no, *row, file) for line_no, (row, file) in lines]
    return create_df(
        spark, f"line_no bigint, {columns_ddl}, source_file string", numbered_rows
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Inject a failure into any task that evaluates a non-null value of ``column``."""
    failure = raise_error(concat(lit("made-up task failure "), spark_partition_id()))
    return df.withColumn(
        column, when(isnotnull(column), failure).otherwise(col(column))
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float columns first and float columns last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    sort_order = sorted(
        range(table.num_columns), key=lambda i: table.schema[i].type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_order]
    )


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET threads = 2")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-5)
    return found == wanted
