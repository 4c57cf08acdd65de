import pytest
from pyspark.sql.functions import col, lit

from fluebook.operators import cleaning, dedupe, parsing
from fluebook.sources.dataset import Dataset
from tests.helpers import assert_tables_equal, feed, create_df, collect_sorted_rows


def create_emissions_feed(spark, *amounts_and_dates):
    return feed(
        spark,
        "emissions",
        [("EU1", "2022", "kiln", *pair) for pair in amounts_and_dates],
    )


@pytest.mark.parametrize(
    ("sent", "standing"),
    [
        ([("200", "2023-06-01"), ("100", "2023-01-01")], 200),
        ([("100", "NA"), ("200", "2023-06-01")], 100),
        ([("100", "2023-06-01"), ("200", "2023-06-01")], 200),
        ([("100", None), ("200", None)], 200),
        ([("100", "2023-01-01"), ("withheld", "2023-06-01"), (None, None)], 100),
    ],
    ids=["later date", "no date", "same date", "both undated", "unusable correction"],
)
def test_emissions_deduplication_precedence(spark, sent, standing):
    cleaned_df = cleaning.clean_emissions(
        create_emissions_feed(spark, *sent).repartition(3)
    )
    assert collect_sorted_rows(cleaned_df, "verified_tonnes") == [(standing,)]


def test_deduplication_keeps_last_report_without_date_column(spark):
    raw_df = create_emissions_feed(
        spark, ("100", "2023-06-01"), ("200", "2023-01-01")
    ).drop("reporting_date")
    assert collect_sorted_rows(cleaning.clean_emissions(raw_df), "verified_tonnes") == [
        (200,)
    ]


def test_deduplication_takes_all_values_from_last_installation_row(spark):
    # The mojibake name is synthetic test data.
    raw_rows = [
        ("bad id", "Old", "DE", "Power", "50", "8"),
        ("bad id", "KÃ¶ln", "ZZ", "NA", "91", "x"),
    ]
    cleaned_df = cleaning.clean_installations(feed(spark, "installations", raw_rows))
    assert collect_sorted_rows(cleaned_df) == [
        (2, "bad id", "Köln", "ZZ", None, 91.0, None, "feed.csv")
    ]


@pytest.mark.parametrize("name", ["emissions", "allowances"])
def test_cleaning_is_idempotent(spark, folders, name):
    cleaned_df = cleaning.clean_feed(
        name, Dataset(spark, folders["awkward"]).feed(name)
    )
    assert_tables_equal(cleaning.clean_feed(name, cleaned_df), cleaned_df)


def test_extra_columns_with_special_characters_pass_through(spark):
    raw_df = create_emissions_feed(spark, ("1", None), ("2", None)).withColumn(
        "a.b `c`", col("line_no")
    )
    assert collect_sorted_rows(cleaning.clean_emissions(raw_df), "a.b `c`") == [(2,)]


def test_clean_feed_rejects_unknown_feed(spark):
    with pytest.raises(ValueError, match="transfers"):
        cleaning.clean_feed("transfers", create_emissions_feed(spark))


def test_normalize_units_converts_to_tonnes_and_drops_unit_column(spark):
    units = ["kt", "t", "Mt", "tonnes", "KT", None]
    df = create_df(spark, "n int, unit string", enumerate(units)).withColumn(
        "amount", lit(2.0)
    )
    normalized_df = parsing.normalize_units(df, "amount")
    assert collect_sorted_rows(normalized_df) == list(enumerate([2e3, 2, 2e6, 2, 2, 2]))
    assert parsing.normalize_units(normalized_df, "amount") is normalized_df


def test_coercion_distinguishes_unparseable_from_missing_values(spark):
    df = create_df(spark, "x string", [("1",), ("2",), ("oops",), ("NA",), (None,)])
    assert collect_sorted_rows(parsing.coerce_numeric(df, ["x"])) == [(None,)] * 3 + [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(parsing.count_coercion_loss(df, ["x"])) == [
        ("x", 2, 2, 1, 1.0, 2.0)
    ]


def test_flags_duplicates_across_line_chunks(spark):
    values = ["a", "b", None, None, "a", "c", "c"]
    df = create_df(spark, "line_no bigint, x string", enumerate(values))
    flagged_df = dedupe.flag_duplicates(df, col("x"), "repeated", lines_per_chunk=2)
    assert collect_sorted_rows(flagged_df.filter("repeated"), "line_no") == [
        (0,),
        (4,),
        (5,),
        (6,),
    ]
    assert flagged_df.count() == 7
