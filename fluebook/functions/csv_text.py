"""Split a column of CSV text into records and fields.

``from_csv`` parses a single record against a fixed schema, so it can neither split a whole file
into records nor handle headers that vary by row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
# A field is an optional quoted part followed by anything up to a comma or line ending (LF or CRLF).
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'
_UNTERMINATED_RECORD = rf"\A(?:(?!{_OPEN_FIELD}){_FIELD},)*+{_OPEN_FIELD}"


def split_records(text: Column) -> Column:
    """Split file contents into records, including the header and skipping empty lines."""
    return regexp_extract_all(_strip_bom(text), lit(_RECORD), 0)


def extract_header(text: Column) -> Column:
    """Return the header record, or null if the file has no records."""
    return regexp_substr(_strip_bom(text), lit(_RECORD))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends in an unterminated quoted field."""
    return line.contains('"') & line.rlike(_UNTERMINATED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def _strip_bom(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
