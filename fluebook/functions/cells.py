"""Parse string columns, given by name, into typed values. Unparseable values become null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fluebook.functions.text import literal, quoted

# Missing-value markers written by spreadsheets and data tools. Matched exactly.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are too lenient for registry data: they accept "1d", "0x1p3" and "2020-1".
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Fast path: nearly all years are in this range, and a set lookup is six times as fast as parsing.
_COMMON_YEARS = [str(year) for year in range(2000, 2051)]


def as_string(column: str) -> Column:
    """Cast a column to string so that already typed input follows the same parsing rules."""
    return expr(_as_string_sql(column))


def is_missing(column: str) -> Column:
    """Return whether the value is null or one of ``MISSING_TOKENS``."""
    return expr(f"coalesce({_is_in_sql(column, MISSING_TOKENS)}, true)")


def to_text(column: str) -> Column:
    """Return the string value unchanged, or null if it is missing."""
    return expr(
        f"if({_is_in_sql(column, MISSING_TOKENS)}, NULL, {_as_string_sql(column)})"
    )


def to_number(column: str) -> Column:
    """Parse decimal or scientific notation as a finite double, allowing surrounding spaces."""
    number_sql = _cast_if_matches_sql(column, _NUMBER, "double")
    return expr(f"nullif(nullif({number_sql}, double('inf')), double('-inf'))")


def to_year(column: str) -> Column:
    """Parse a year as a 32-bit int, truncating toward zero: ``2019.7`` becomes 2019."""
    fallback_sql = f"try_cast({_cast_if_matches_sql(column, _NUMBER, 'double')} AS int)"
    return expr(
        f"if({_is_in_sql(column, _COMMON_YEARS)}, int({_as_string_sql(column)}), {fallback_sql})"
    )


def to_whole_number(column: str) -> Column:
    """Parse decimal digits directly as a bigint, avoiding floating-point precision loss."""
    return as_string(column).try_cast("bigint")


def to_date(column: str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return expr(_cast_if_matches_sql(column, _DATE, "date"))


_PARSERS = {
    "string": to_text,
    "double": to_number,
    "int": to_year,
    "bigint": to_whole_number,
    "date": to_date,
}


def parse_as(column: str, data_type: str) -> Column:
    """Parse a column as the Spark SQL type ``data_type``."""
    return _PARSERS[data_type](column)


def _as_string_sql(column: str) -> str:
    return f"string({quoted(column)})"


def _is_in_sql(column: str, tokens: Iterable[str]) -> str:
    return f"{_as_string_sql(column)} IN ({', '.join(map(literal, tokens))})"


def _cast_if_matches_sql(column: str, pattern: str, data_type: str) -> str:
    value_sql = _as_string_sql(column)
    return f"try_cast(if({value_sql} RLIKE {literal(pattern)}, {value_sql}, NULL) AS {data_type})"
