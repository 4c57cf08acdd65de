"""Text expressions for encoding repair, surrogate keys and JSON serialization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    encode,
    expr,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

# Placeholder for null fields in a surrogate key. Matches the one in the dbt-utils package, so
# that these keys can be joined to keys generated by dbt.
NULL_KEY_FIELD = "_dbt_utils_surrogate_key_null_"


def repair_latin1(text: Column) -> Column:
    """Repair one round of mojibake caused by decoding UTF-8 bytes as Latin-1.

    The repair applies to the whole value or not at all: text with a character above U+00FF, or
    whose bytes are not valid UTF-8, is returned unchanged.
    """
    latin1_bytes = when(~text.rlike(r"[^\x00-\xFF]"), encode(text, "ISO-8859-1"))
    return coalesce(try_validate_utf8(latin1_bytes.cast("string")), text)


def surrogate_key_sql(*columns: str) -> str:
    """Return the ``surrogate_key`` expression as Spark SQL, for use in view definitions."""
    fields = ", ".join(
        f"coalesce(CAST({c} AS STRING), '{NULL_KEY_FIELD}')" for c in columns
    )
    return f"md5(concat_ws('-', {fields}))"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    return expr(surrogate_key_sql(*map(quoted, columns)))


def row_as_json(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, keeping null fields."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC"}
    return to_json(struct(*map(quoted, columns)), options)


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
