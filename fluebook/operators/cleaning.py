"""Clean source feeds: parse columns, drop unusable rows and deduplicate by key.

Unlike a load, cleaning does not validate values: malformed ids, out-of-range years and negative
tonnes are kept. Extra columns pass through from the retained row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fluebook.functions.text import repair_latin1
from fluebook.operators.dedupe import keep_last, keep_latest_report
from fluebook.operators.parsing import parse_columns
from fluebook.tables import ALLOWANCES, EMISSIONS, INSTALLATIONS, source_table


def fix_encoding(df: DataFrame, column: str, flag: str | None = None) -> DataFrame:
    """Repair text wrongly decoded as Latin-1, optionally marking changed rows in column ``flag``."""
    text = col(column)
    repaired = repair_latin1(text)
    flag_columns = {flag: ~repaired.eqNullSafe(text)} if flag else {}
    return df.withColumns({column: repaired, **flag_columns})


def standing_rows(name: str, typed: DataFrame) -> DataFrame:
    """Return the latest row per key of a parsed feed, fixing the encoding of installation names."""
    table = source_table(name)
    if table is EMISSIONS:
        return keep_latest_report(typed)
    deduplicated = keep_last(typed, table.key)
    return (
        fix_encoding(deduplicated, "name") if table is INSTALLATIONS else deduplicated
    )


def clean_installations(feed: DataFrame) -> DataFrame:
    """Return the last row per installation, with name encoding fixed and coordinates parsed."""
    typed = parse_columns(feed, INSTALLATIONS.without_lineage().columns)
    return standing_rows(INSTALLATIONS.name, typed)


def clean_emissions(feed: DataFrame) -> DataFrame:
    """The latest usable report per key, so an unusable correction leaves the older one standing.

    Dates stay text and are compared as text.
    """
    column_types = {
        "installation_id": "string",
        "year": "int",
        "activity_type": "string",
        "verified_tonnes": "double",
    }
    if "reporting_date" in feed.columns:
        column_types["reporting_date"] = "string"
    required_columns = ["installation_id", "year", "verified_tonnes"]
    return standing_rows(
        EMISSIONS.name,
        parse_columns(feed, column_types).dropna(subset=required_columns),
    )


def clean_allowances(feed: DataFrame) -> DataFrame:
    """Drop rows missing the id, year or either amount; keep the last per installation and year."""
    column_types = ALLOWANCES.without_lineage().columns
    return standing_rows(
        ALLOWANCES.name,
        parse_columns(feed, column_types).dropna(subset=list(column_types)),
    )


def clean_feed(name: str, feed: DataFrame) -> DataFrame:
    """Clean the feed for the source table ``name``."""
    cleaners = {
        INSTALLATIONS: clean_installations,
        EMISSIONS: clean_emissions,
        ALLOWANCES: clean_allowances,
    }
    return cleaners[source_table(name)](feed)
