import hashlib
import math
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fluebook.functions import cells, instants
from fluebook.functions.ratios import growth_pct, safe_divide
from fluebook.functions.text import literal, repair_latin1, surrogate_key
from tests.helpers import create_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_expression(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        create_df(spark, schema, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (
            cells.to_text,
            {"NA": None, "": None, None: None, "na": "na", " NA": " NA", " ": " "},
        ),
        (cells.is_missing, {"#N/A N/A": True, None: True, "0": False, "NONE": False}),
        (
            cells.to_number,
            {" 12 ": 12.0, "1e3": 1000.0, "+.5": 0.5, "5.": 5.0, "-2": -2.0},
        ),
        (
            cells.to_number,
            dict.fromkeys(["oops", "1,000", "1d", "0x1p3", "NaN", "1e999", "1\n"]),
        ),
        (
            cells.to_year,
            {"2022": 2022, "2022.7": 2022, "-0.5": 0, "3e10": None, "1e999": None},
        ),
        (cells.to_whole_number, {"9007199254740993": 9007199254740993, "many": None}),
        (
            cells.to_date,
            {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2021-3-1": None},
        ),
    ],
)
def test_cell_parsers(spark, parser, cases):
    assert evaluate_expression(spark, parser("x"), cases) == list(cases.values())


@hypothesis_settings
@given(
    st.lists(st.text("0123456789.eE+- d,\t", max_size=5), min_size=150, max_size=150)
)
def test_to_number_matches_python_float_for_plain_notation(spark, texts):
    def parse_float(text):
        try:
            number = float(text) if re.fullmatch(r"[-+.0-9eE ]*", text) else math.nan
        except ValueError:
            return None
        return number if math.isfinite(number) else None

    assert evaluate_expression(spark, cells.to_number("x"), texts) == [
        parse_float(text) for text in texts
    ]


def test_to_number_accepts_numeric_input(spark):
    values = [2022.7, 1e10, math.nan, None]
    assert evaluate_expression(spark, cells.to_number("x"), values, "x double") == [
        2022.7,
        1e10,
        None,
        None,
    ]


def test_repair_latin1_applies_once_and_only_to_whole_values(spark):
    # The mojibake names are synthetic test data.
    cases = {"KÃ¶ln": "Köln", "KÃ\x83Â¶ln": "KÃ¶ln"}
    cases |= {
        text: text
        for text in ["Köln", "a – b", "â€“", "KÃ¶ln – x", "í\xa0\x80", "", None]
    }
    assert evaluate_expression(spark, repair_latin1(col("x")), cases) == list(
        cases.values()
    )


@hypothesis_settings
@given(st.lists(st.text(max_size=8), min_size=50, max_size=50))
def test_repair_latin1_restores_arbitrary_text(spark, texts):
    # Deliberately decode the generated UTF-8 text as Latin-1 to produce mojibake.
    mojibake = [text.encode().decode("latin-1") for text in texts]
    assert evaluate_expression(spark, repair_latin1(col("x")), mojibake) == texts


def test_surrogate_keys_distinguish_null_positions(spark):
    rows = [("1", 2), ("1", None), (None, 1)]
    keys = evaluate_expression(spark, surrogate_key("a", "b"), rows, "a string, b int")
    hash_inputs = [
        "1-2",
        "1-_dbt_utils_surrogate_key_null_",
        "_dbt_utils_surrogate_key_null_-1",
    ]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's a \\' \\n"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_division_by_zero_is_null_and_growth_from_zero_is_infinite(spark):
    pairs = [(6.0, 4.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (1.0, None), (None, 0.0)]
    a = col("a")
    b = col("b")
    schema = "a double, b double"
    assert (
        evaluate_expression(spark, safe_divide(a, b), pairs, schema)
        == [1.5] + [None] * 5
    )
    assert (
        evaluate_expression(spark, growth_pct(a, b), pairs, schema)
        == [50, math.inf, -math.inf] + [None] * 3
    )


def test_timestamp_functions_use_utc_before_and_after_epoch(spark):
    one_microsecond = timedelta(microseconds=1)
    new_year = datetime(2020, 1, 1, tzinfo=UTC)
    timestamps = [
        new_year,
        new_year - one_microsecond,
        instants.EPOCH - one_microsecond,
    ]
    years = evaluate_expression(
        spark, instants.utc_year(col("x")), timestamps, "x timestamp"
    )
    assert years == [2020, 2019, 1969]
    assert evaluate_expression(
        spark, instants.timestamp_literal(datetime(2020, 1, 1)), [""]
    ) == [new_year]
