import pytest
from pyspark.sql.functions import lit

from fluebook.errors import MissingColumns
from fluebook.jobs.gate import (
    accepted_rows_table,
    failure_counts_table,
    validate_and_publish_feed,
)
from fluebook.operators.validation import (
    EMISSION_CONTRACT,
    INSTALLATION_CONTRACT,
    get_contract,
)
from tests.helpers import feed, collect_sorted_rows

INSTALLATION_ROW = ("EU000001", "Plant", "DE", "Power", "50", None)


def test_valid_rows_with_extra_columns_pass_validation(spark):
    feed_df = feed(
        spark, "installations", [INSTALLATION_ROW, ("EU1234567", *INSTALLATION_ROW[1:])]
    )
    assert INSTALLATION_CONTRACT.failures(
        feed_df.withColumn("note", lit("x"))
    ).isEmpty()


def test_reports_all_failures_per_row(spark):
    rows = [("EU1", "NA", "ZZ", "Power", "91", "e"), ("EU1", *INSTALLATION_ROW[1:])]
    feed_df = feed(spark, "installations", rows)
    assert collect_sorted_rows(INSTALLATION_CONTRACT.failures(feed_df)) == [
        (1, "country_code", "accepted_values", "ZZ"),
        (1, "installation_id", "pattern", "EU1"),
        (1, "installation_id", "unique", "EU1"),
        (1, "latitude", "range", "91"),
        (1, "longitude", "type", "e"),
        (1, "name", "not_null", None),
        (2, "installation_id", "pattern", "EU1"),
        (2, "installation_id", "unique", "EU1"),
    ]


def test_bounds_are_inclusive(spark):
    cases = [("2004", "0"), ("2005", "0"), ("2100.9", "-0"), ("2101", "-1")]
    feed_df = feed(
        spark, "emissions", [("EU000001", year, "kiln", t, None) for year, t in cases]
    )
    failures_df = EMISSION_CONTRACT.failures(feed_df)
    assert collect_sorted_rows(failures_df, "line_no", "failure_value") == [
        (1, "2004"),
        (4, "-1"),
        (4, "2101"),
    ]


def test_malformed_date_passes_validation_but_is_unloadable(spark):
    feed_df = feed(spark, "emissions", [("EU000001", "2020", "kiln", "1", "pending")])
    assert EMISSION_CONTRACT.failures(feed_df).isEmpty()
    assert EMISSION_CONTRACT.loadable(feed_df).isEmpty()
    assert collect_sorted_rows(EMISSION_CONTRACT.unloadable(feed_df), "error") == [
        ("reporting_date: type",)
    ]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("installations", "installation_id"),
        ("emissions", "reporting_date"),
        ("allowances", "year"),
    ],
)
def test_missing_column_raises(spark, name, column):
    feed_df = feed(spark, name, []).withColumnRenamed(column, column.upper())
    with pytest.raises(MissingColumns, match=column):
        get_contract(name).failures(feed_df)


def test_publishes_only_files_without_validation_failures(spark, warehouse):
    rows = [("EU000001", year, "5", "1e1") for year in ("2020.0", "2021", "1999", "x")]
    result = validate_and_publish_feed(
        warehouse, "allowances", feed(spark, "allowances", rows, list("abbb"))
    )

    assert collect_sorted_rows(result.verdicts) == [
        ("a", 1, 0, 0, True, False),
        ("b", 3, 2, 2, False, False),
    ]
    accepted_df = warehouse.read(accepted_rows_table("allowances"))
    assert collect_sorted_rows(accepted_df) == [(1, "EU000001", 2020, 5.0, 10.0, "a")]
    failure_counts_df = warehouse.read(failure_counts_table("allowances")).filter(
        "failures > 0"
    )
    assert collect_sorted_rows(failure_counts_df) == [
        ("year", "range", 1),
        ("year", "type", 1),
    ]


def test_unknown_source_table_raises(spark, warehouse):
    with pytest.raises(ValueError, match="transfers"):
        validate_and_publish_feed(warehouse, "transfers", feed(spark, "allowances", []))
