"""Read input CSV files, resolving columns by header name.

Spark's CSV source binds columns by position and takes their names from one file only. Column order
varies between input files, so records are read without a header and each file's first record is
used to map names to positions. Only one row per file is collected, comparable to a file listing.
"""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, collect_list, count

from fluebook.errors import MissingColumns
from fluebook.functions.cells import to_text
from fluebook.functions.csv_text import ends_inside_quotes
from fluebook.functions.text import quoted
from fluebook.operators.combining import union_by_name
from fluebook.sources.scratch import materialize
from fluebook.tables import source_table

logger = logging.getLogger(__name__)

Header = tuple[str | None, ...]

LINES_PER_FILE = 10**12
# Options that make Spark read and write standard CSV without altering any value.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the parser then drops from values with quotes.
    "charToEscapeQuoteEscaping": '"',
    # With line ending auto-detection, the parser misreads files that mix LF and CRLF and rewrites
    # line breaks inside quotes. Split on LF instead, then strip the CR from the last field.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A sentinel that appears in no file, so quoted empty fields stay strings and unquoted ones are null.
_NO_NULL_TOKEN = "\0null\0"
_DEFAULT_COLUMN_COUNT = 16
_SPLIT_KEY = ["path", "split_start"]
# Broadcast the metadata of up to this many input splits to avoid shuffling the records.
_MAX_BROADCAST_SPLITS = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    trusted: Collection[str] = (),
) -> DataFrame:
    """Read a file, folder or glob as string columns, adding ``line_no`` and ``source_file``.

    ``line_no`` numbers each file's records from 1, offset by ``LINES_PER_FILE`` for each successive
    file in path order. An input column with either name is kept as ``delivered_<name>``, unless it
    is listed in ``trusted``, in which case it replaces the generated column. Raises
    ``MissingColumns`` if a file lacks a ``required`` or ``trusted`` column.

    A large file is split across tasks, unless it has a line break inside quotes.
    """
    records, splits, headers = _parse_to_scratch(spark, path)
    for file, header in headers.items():
        if missing_columns := [
            name for name in (*required, *trusted) if name not in header
        ]:
            raise MissingColumns(f"{unquote(file)} lacks {', '.join(missing_columns)}")

    columns = _merge_column_names([*required, *trusted], set(headers.values()))
    lineage_exprs = {"line_no": "first_line + record_no", "source_file": "file_name"}
    data_exprs = {}
    for name, expr in _cells(columns).items():
        if name in trusted:
            lineage_exprs[name] = expr
        else:
            data_exprs[
                f"delivered_{name}" if name.lower() in lineage_exprs else name
            ] = expr
    return _select_data_records(records, splits, headers, columns).selectExpr(
        f"bigint({lineage_exprs['line_no']}) AS line_no",
        *(f"{expr} AS {quoted(name)}" for name, expr in data_exprs.items()),
        f"{lineage_exprs['source_file']} AS source_file",
    )


def read_feed(
    spark: SparkSession, name: str, path: str, trusted: Collection[str] = ()
) -> DataFrame:
    """Read the files of source table ``name`` as a feed, leaving the raw values unchanged."""
    return read_csv(
        spark, path, list(source_table(name).without_lineage().columns), trusted
    )


def scan_folder(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Return each record's ``source_file``, 1-based ``record_no`` and table columns as strings.

    A value is null if it is a missing-value token, if the header lacks its column or if the record
    is too short. Unlike ``read_feed``, this accepts any header.
    """
    columns = list(source_table(name).without_lineage().columns)
    raw_df = _select_data_records(*_parse_to_scratch(spark, path), columns).selectExpr(
        "file_name AS source_file",
        "record_no",
        *(f"{expr} AS {column}" for column, expr in _cells(columns).items()),
    )
    return raw_df.withColumns({column: to_text(column) for column in columns})


def read_feed_with_fallback(
    spark: SparkSession,
    name: str,
    local: str,
    live: str | None = None,
    local_only: bool = True,
) -> DataFrame:
    """Read ``live`` if it is given and ``local_only`` is off; otherwise, or on failure, ``local``."""
    if live and not local_only:
        try:
            return read_feed(spark, name, live)
        except (MissingColumns, PySparkException, Py4JJavaError) as error:
            logger.warning(
                "live source of %s failed, reading %s instead: %s", name, local, error
            )
    return read_feed(spark, name, local)


def _parse_to_scratch(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame, dict[str, Header]]:
    """Parse the files into scratch storage and return their records, splits and headers."""
    file_groups = _group_files_by_multiline(spark, path)
    if not file_groups:
        raise MissingColumns(f"{path} holds no file with a header")
    num_columns = _DEFAULT_COLUMN_COUNT
    while True:
        records = materialize(
            union_by_name(
                _read_records(spark, files, num_columns, multiline)
                for multiline, files in file_groups.items()
            )
        )
        splits = materialize(_compute_split_offsets(records))
        header_records = _with_record_no(records, splits).filter("record_no = 0")
        headers = {}
        for header, files in (
            header_records.groupBy("cells").agg(collect_list("path")).collect()
        ):
            headers |= dict.fromkeys(files, tuple(header))
        if all(header[-1] is None for header in headers.values()):
            return records, splits, headers
        num_columns *= 4


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group non-blank files by whether they contain a multiline quoted field."""
    lines = spark.read.text(path, lineSep="\n").filter(
        col("value").rlike(r"[^\x00-\x20]")
    )
    files_df = lines.groupBy(col("_metadata.file_path").alias("path")).agg(
        bool_or(ends_inside_quotes(col("value"))).alias("multiline")
    )
    return dict(files_df.groupBy("multiline").agg(collect_list("path")).collect())


def _read_records(
    spark: SparkSession, files: list[str], num_columns: int, multiline: bool
) -> DataFrame:
    """Read each record as an array of ``num_columns`` fields, with its file, split and sequence."""
    columns = [f"c{index}" for index in range(num_columns)]
    field_exprs = [
        rf"if({next_name} IS NULL AND endswith({name}, '\r'), "
        rf"if({name} = '\r', NULL, left({name}, length({name}) - 1)), {name})"
        for name, next_name in zip(columns, [*columns[1:], "NULL"], strict=True)
    ]
    escaped_paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file)) for file in files
    ]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    df = reader.options(**CSV_OPTIONS).csv(
        escaped_paths, multiLine=multiline, nullValue=_NO_NULL_TOKEN
    )
    return df.filter(r"NOT (c0 <=> '\r' AND c1 IS NULL)").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS sequence",
        f"array({', '.join(field_exprs)}) AS cells",
    )


def _compute_split_offsets(records: DataFrame) -> DataFrame:
    """Compute each split's offset (``shift``) from sequence numbers to per-file record numbers."""
    running_count = F.sum("size").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    return (
        records.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("size"), F.max("sequence").alias("last"))
        .select(*_SPLIT_KEY, (running_count - 1 - col("last")).alias("shift"))
    )


def _with_record_no(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Join records to their split metadata and add ``record_no``, which is 0 for a header."""
    if splits.count() <= _MAX_BROADCAST_SPLITS:
        splits = broadcast(splits)
    return records.join(splits, _SPLIT_KEY).withColumn(
        "record_no", F.expr("sequence + shift")
    )


def _select_data_records(
    records: DataFrame,
    splits: DataFrame,
    headers: Mapping[str, Header],
    columns: Sequence[str],
) -> DataFrame:
    """Return the non-header records, with the column positions that ``_cells(columns)`` needs."""
    positions_df = _map_column_positions(records.sparkSession, headers, columns)
    return _with_record_no(records, splits.join(positions_df, "path")).filter(
        "record_no > 0"
    )


def _cells(columns: Sequence[str]) -> dict[str, str]:
    return {name: f"get(cells, places[{index}])" for index, name in enumerate(columns)}


def _merge_column_names(required: Sequence[str], headers: set[Header]) -> list[str]:
    """Return the required names, then all other header names, deduplicated case-insensitively."""
    names = {name.lower(): name for name in required}
    for name in sorted({name for header in headers for name in header if name}):
        names.setdefault(name.lower(), name)
    return list(names.values())


def _map_column_positions(
    spark: SparkSession, headers: Mapping[str, Header], columns: Sequence[str]
) -> DataFrame:
    """Return one row per file, with each column's index in ``places`` (-1 if it is missing)."""
    # Line numbers must fit in 64 bits, even with millions of files.
    stride = min(LINES_PER_FILE, 2**63 // len(headers))
    file_metadata = [
        {
            "path": path,
            "file_name": unquote(path.rpartition("/")[2]),
            "first_line": index * stride,
            "places": [
                header.index(name) if name in header else -1 for name in columns
            ],
        }
        for index, (path, header) in enumerate(sorted(headers.items()))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(file_metadata))
