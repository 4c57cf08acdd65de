"""Data quality tests for the warehouse. A test passes if its query returns no failing rows.

Tests look up raw tables, staging views and marts by name in a ``relations`` mapping.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fluebook.errors import DataTestsFailed
from fluebook.functions.text import row_as_json
from fluebook.operators.combining import union_by_name
from fluebook.operators.dedupe import find_candidate_violations
from fluebook.operators.skew import salted_join
from fluebook.operators.validation import ACCEPTED_COUNTRIES, FIRST_YEAR
from fluebook.session import run_in_parallel
from fluebook.sources.scratch import materialize
from fluebook.tables import REPORT_KEY

Relations = Mapping[str, DataFrame]

# No single report can plausibly exceed this many tonnes.
MAX_REPORT_TONNES = 100_000_000

_NOT_NULL_COLUMNS = {
    "installations": ["installation_id", "country_code", "sector"],
    "emissions": ["installation_id", "year", "verified_tonnes"],
    "allowances": ["installation_id", "year"],
    "country_codes": ["country_code"],
    "stg_installations": ["installation_id", "country_code", "sector"],
    "stg_emissions": ["emission_id", "installation_id", "year", "verified_tonnes"],
    "stg_allowances": ["allowance_id", "installation_id", "year"],
    "mart_country_emissions": ["country_code", "year"],
    "mart_sector_trends": ["sector", "year"],
    "mart_top_emitters": ["installation_id", "rank_in_year"],
    "mart_compliance_gap": ["country_code"],
}
_UNIQUE_COLUMNS = {
    "installations": "installation_id",
    "country_codes": "country_code",
    "stg_installations": "installation_id",
    "stg_emissions": "emission_id",
    "stg_allowances": "allowance_id",
}


@dataclass(frozen=True, eq=False)
class DataTest:
    """A data test on one column. ``offenders`` returns its failing rows.

    ``offends`` is the failure predicate of a row-level test; such tests share one scan per relation.
    ``tally`` is set if the failures can be counted more cheaply than they can be listed.
    """

    relation: str
    column: str
    name: str
    offenders: Callable[[Relations], DataFrame]
    offends: Column | None = None
    tally: Callable[[Relations], DataFrame] | None = None

    @property
    def label(self) -> str:
        return f"{self.relation}.{self.column}.{self.name}"


def row_test(relation: str, column: str, name: str, fails: Column) -> DataTest:
    """Build a row-level test that fails for each row where ``fails`` is true."""
    return DataTest(
        relation,
        column,
        name,
        lambda relations: relations[relation].filter(fails),
        fails,
    )


def not_null(relation: str, column: str) -> DataTest:
    return row_test(relation, column, "not_null", isnull(column))


def between(
    relation: str,
    column: str,
    min_value: float,
    max_value: float,
    name: str = "between",
) -> DataTest:
    """Build a range test with inclusive bounds. Nulls pass."""
    return row_test(relation, column, name, ~col(column).between(min_value, max_value))


def non_negative(relation: str, column: str) -> DataTest:
    return row_test(relation, column, "non_negative", col(column) < 0)


def unique(relation: str, column: str) -> DataTest:
    """Build a test that reports each duplicated non-null value once, with its ``count``."""

    def find_failures(relations: Relations) -> DataFrame:
        values = relations[relation].select(column).filter(isnotnull(column))
        _, candidates = find_candidate_violations(values, [column])
        counts = (
            (values.limit(0) if candidates is None else candidates)
            .groupBy(column)
            .count()
        )
        return counts.filter("count > 1")

    return DataTest(relation, column, "unique", find_failures)


def accepted_values(relation: str, column: str, accepted: Sequence[str]) -> DataTest:
    """Build a test that reports each non-null value not in ``accepted`` once, with its ``count``."""

    def find_failures(relations: Relations) -> DataFrame:
        return (
            relations[relation]
            .filter(~col(column).isin(*accepted))
            .groupBy(column)
            .count()
        )

    return DataTest(relation, column, "accepted_values", find_failures)


def no_orphans(relation: str, column: str, parent: str) -> DataTest:
    """Build a referential integrity test: rows fail if ``column`` has no match in ``parent``."""

    def find_failures(relations: Relations) -> DataFrame:
        return find_orphans(relations[relation], relations[parent], column)

    def count_failures(relations: Relations) -> DataFrame:
        return _find_unmatched_values(relations[relation], relations[parent], column)

    return DataTest(relation, column, "no_orphans", find_failures, tally=count_failures)


def find_orphans(
    df: DataFrame, parent: DataFrame, column: str = "installation_id"
) -> DataFrame:
    """Return the rows whose ``column`` has no match in ``parent``.

    The unmatched keys are computed first. If there are few, the full rows need no shuffle.
    """
    # Wrap the key in a struct to make the join null-safe.
    join_key = struct(column).alias("_value")
    unmatched = materialize(_find_unmatched_values(df, parent, column)).select(
        join_key, "count"
    )
    keyed = df.select("*", join_key)
    salt_cols = df.columns
    orphans = salted_join(
        keyed, unmatched, ["_value"], "semi", spread_by=salt_cols, counts=unmatched
    )
    return orphans.drop("_value")


def emission_range_tests(as_of: date) -> list[DataTest]:
    """Return the range tests for tonnes and years, allowing up to the year after ``as_of``."""
    return [
        between("stg_emissions", "verified_tonnes", 0, MAX_REPORT_TONNES),
        non_negative("stg_emissions", "verified_tonnes"),
        between("stg_emissions", "year", FIRST_YEAR, as_of.year + 1, "year_range"),
    ]


def warehouse_tests(as_of: date) -> list[DataTest]:
    """Return the 36 tests that run on every build."""
    return [
        *(
            not_null(relation, column)
            for relation, columns in _NOT_NULL_COLUMNS.items()
            for column in columns
        ),
        *(unique(relation, column) for relation, column in _UNIQUE_COLUMNS.items()),
        accepted_values("stg_installations", "country_code", ACCEPTED_COUNTRIES),
        *emission_range_tests(as_of),
        no_orphans("stg_emissions", "installation_id", "stg_installations"),
    ]


def run_tests(tests: Sequence[DataTest], relations: Relations) -> DataFrame:
    """Return ``relation``, ``column_name``, ``test_name``, ``failures`` and ``passed`` per test."""
    test_ids = {test: lit(index).alias("test") for index, test in enumerate(tests)}
    one = lit(1).alias("count")
    row_tests: dict[str, list[DataTest]] = {}
    for test in tests:
        if test.offends is not None:
            row_tests.setdefault(test.relation, []).append(test)

    def get_failure_counts(test: DataTest) -> DataFrame:
        if test.tally is not None:
            return test.tally(relations).select(test_ids[test], "count")
        return test.offenders(relations).select(test_ids[test], one)

    spark = relations[tests[0].relation].sparkSession
    tasks = (
        partial(get_failure_counts, test) for test in tests if test.offends is None
    )
    failures = run_in_parallel(spark, *tasks)
    for relation, relation_tests in row_tests.items():
        labels = {test: test_ids[test] for test in relation_tests}
        failures.append(
            _explode_failed_tests(relations[relation], labels, "test").select(
                "test", one
            )
        )

    all_tests = spark.range(len(tests), numPartitions=1)
    zero_counts = all_tests.selectExpr("id AS test", "0 AS count")
    counts = (
        union_by_name([zero_counts, *failures])
        .groupBy("test")
        .agg(F.sum("count").alias("failures"))
    )
    metadata = {
        "relation": [test.relation for test in tests],
        "column_name": [test.column for test in tests],
        "test_name": [test.name for test in tests],
    }
    return counts.select(
        *(get(lit(values), "test").alias(name) for name, values in metadata.items()),
        "failures",
        expr("failures = 0 AS passed"),
    )


def list_failures(tests: Sequence[DataTest], relations: Relations) -> DataFrame:
    """List each failure counted by ``run_tests`` for remediation, as JSON in ``offender``."""

    def get_failure_details(test: DataTest) -> DataFrame:
        failed_rows = test.offenders(relations)
        return failed_rows.select(
            lit(test.relation).alias("relation"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            col(test.column).cast("string").alias("value"),
            row_as_json(failed_rows.columns).alias("offender"),
        )

    return union_by_name(map(get_failure_details, tests))


def require_passed(results: DataFrame) -> None:
    """Raise ``DataTestsFailed`` if any test in the ``run_tests`` results failed."""
    failed = [
        f"{test.relation}.{test.column_name}.{test.test_name} ({test.failures})"
        for test in results.filter("NOT passed").collect()
    ]
    if failed:
        raise DataTestsFailed(f"failed data tests: {', '.join(sorted(failed))}")


def emission_range_violations(emissions: DataFrame, as_of: date) -> DataFrame:
    """Return each emission row once per failed range test on tonnes or years."""
    labels = {test: lit(test.name) for test in emission_range_tests(as_of)}
    failed = _explode_failed_tests(emissions, labels, "test_name")
    return failed.select(*REPORT_KEY, "test_name", "verified_tonnes", "reporting_date")


def _find_unmatched_values(df: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the values missing from ``parent``, each with its row ``count``."""
    counts = df.groupBy(column).count()
    return counts.join(parent.select(column), column, "left_anti")


def _explode_failed_tests(
    df: DataFrame, labels: Mapping[DataTest, Column], output_col: str
) -> DataFrame:
    """Emit each row once per failed row-level test. Filter first to allow predicate pushdown."""
    failed_labels = array(
        *(when(test.offends, label) for test, label in labels.items())
    )
    failed_rows = df.filter(reduce(or_, (test.offends for test in labels)))
    return failed_rows.withColumn(output_col, explode(failed_labels)).filter(
        isnotnull(output_col)
    )
