"""Parse string columns into typed values and count parse failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    try_element_at,
)

from fluebook.functions.cells import is_missing, parse_as

# Name of the struct column where ``with_parsed`` stores the parsed values.
PARSED = "_parsed"

# Tonnes of CO2 equivalent per reporting unit. Units are case-sensitive: "Mt" is not "mt".
TONNES_PER_UNIT = {"t": 1.0, "tonnes": 1.0, "kt": 1_000.0, "Mt": 1_000_000.0}


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter through a projection by inlining the projected expression wherever
    the filter references it. It cannot do so through a generator, hence the single-row explode.
    """
    return explode(array(expr))


def with_parsed(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add the parsed values as the ``PARSED`` struct column, keeping the raw columns."""
    parsed = struct(
        *(parse_as(name, dtype).alias(name) for name, dtype in dtypes.items())
    )
    return df.withColumn(PARSED, prevent_filter_pushdown(parsed))


def get_parsed_column(column: str) -> Column:
    """Return the parsed value that ``with_parsed`` added for ``column``."""
    return col(f"{PARSED}.{column}")


def replace_with_parsed(df: DataFrame) -> DataFrame:
    """Replace the raw columns with their parsed values from ``with_parsed``."""
    columns = df.schema[PARSED].dataType.names
    return df.withColumns({name: get_parsed_column(name) for name in columns}).drop(
        PARSED
    )


def parse_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Parse columns to the given types. Missing or unparseable values become null."""
    return replace_with_parsed(with_parsed(df, dtypes))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to double. Non-numeric values become null."""
    return df.withColumns({name: parse_as(name, "double") for name in columns})


def count_coercion_loss(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values per column that are missing, numeric, or nulled by ``coerce_numeric``."""

    def profile_column(name: str) -> Column:
        missing_count = count_if(is_missing(name))
        parsed_count = count(get_parsed_column(name))
        return struct(
            lit(name).alias("column_name"),
            missing_count.alias("missing"),
            parsed_count.alias("parsed"),
            (count("*") - missing_count - parsed_count).alias("lost"),
            F.min(get_parsed_column(name)).alias("min_value"),
            F.max(get_parsed_column(name)).alias("max_value"),
        )

    parsed = with_parsed(df, dict.fromkeys(columns, "double"))
    return parsed.agg(array(*map(profile_column, columns)).alias("found")).select(
        inline("found")
    )


def normalize_units(df: DataFrame, value_col: str, unit_col: str = "unit") -> DataFrame:
    """Convert ``value_col`` to tonnes and drop ``unit_col``.

    Unknown or null units are treated as tonnes. Returns ``df`` unchanged if it has no unit column.
    """
    if unit_col not in df.columns:
        return df
    factors = create_map(
        *(lit(item) for pair in TONNES_PER_UNIT.items() for item in pair)
    )
    factor = coalesce(try_element_at(factors, col(unit_col)), lit(1.0))
    return df.withColumn(value_col, parse_as(value_col, "double") * factor).drop(
        unit_col
    )
