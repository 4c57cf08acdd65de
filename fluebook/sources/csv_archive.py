"""Read the delivery archive, a table in which each row holds one copy of a CSV file.

Its columns are ``file_id`` (increasing in fetch order), ``source_table``, ``file_name``,
``origin`` (``live`` or ``local``) and ``csv_text`` (null if the download failed).
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from fluebook.functions import csv_text
from fluebook.functions.cells import to_text
from fluebook.functions.text import row_as_json
from fluebook.operators.parsing import prevent_filter_pushdown
from fluebook.operators.ranking import add_dense_index
from fluebook.operators.skew import salted_join
from fluebook.sources.scratch import materialize
from fluebook.tables import SOURCE_TABLES, source_table

logger = logging.getLogger(__name__)

EXPECTED_COLUMNS = {
    name: list(table.without_lineage().columns) for name, table in SOURCE_TABLES.items()
}
# Records from files larger than this are repartitioned across tasks before parsing.
LARGE_FILE_BYTES = 8 << 20
# A string value holds less than 2 GiB, and a record takes at least two bytes.
_MAX_RECORDS = 1 << 30
_MAX_FILES = (1 << 63) // _MAX_RECORDS


def scan_files(
    archive: DataFrame,
    table_name: str | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Parse the files of one source table, or of all three, into one row per data record.

    Fields are matched by header name and kept as strings. A field is null if it is a null marker,
    the header lacks its column or the record is too short. ``record_no`` starts at 1 in each file.
    """
    names = (
        list(SOURCE_TABLES) if table_name is None else [source_table(table_name).name]
    )
    columns = list(
        dict.fromkeys(column for name in names for column in EXPECTED_COLUMNS[name])
    )
    # Rebalance because CSV compresses so well that one input split can hold gigabytes of text.
    # Separate small and large files only after the rebalance, so both branches share one scan.
    files = (
        archive.filter(col("source_table").isin(names) & _has_csv_text())
        .hint("rebalance", "file_id")
        .withColumn(
            "large",
            prevent_filter_pushdown(octet_length("csv_text") > large_file_bytes),
        )
    )
    small_df, large_df = (
        _parse_records(files.filter(cond), columns) for cond in ("NOT large", "large")
    )
    field_exprs = {
        column: csv_text.unquote(expr(f"get(fields, places[{index}] - 1)"))
        for index, column in enumerate(columns)
    }
    return (
        small_df.unionByName(large_df.repartition("file_id", "record_no"))
        .withColumn("fields", csv_text.split_fields(col("record")))
        .withColumns(field_exprs)
        .select(
            "file_id",
            col("record_no").cast("bigint"),
            "source_table",
            *(to_text(column).alias(column) for column in columns),
        )
    )


def detect_header_drift(archive: DataFrame) -> DataFrame:
    """List each file's ``absent`` and ``extra`` columns. Any absent column sets ``blocks_load``."""
    expected = create_map(
        *(lit(item) for pair in EXPECTED_COLUMNS.items() for item in pair)
    )
    header = coalesce(_parse_header(col("record")), array())
    findings = create_map(
        lit("absent"), "absent", lit("extra"), array_except("header", "expected")
    )
    return (
        _filter_known_tables(archive)
        .filter(_has_csv_text())
        .withColumn(
            "record", prevent_filter_pushdown(csv_text.extract_header(col("csv_text")))
        )
        .withColumns({"header": header, "expected": expected[col("source_table")]})
        .withColumn("absent", array_except("expected", "header"))
        .select("*", explode(findings).alias("finding", "names"))
        .select(
            "file_id",
            explode("names").alias("column_name"),
            "source_table",
            "file_name",
            "finding",
            (size("absent") > 0).alias("blocks_load"),
        )
    )


def choose_copies(
    archive: DataFrame, local_only: bool = True, required: Sequence[str] = ()
) -> DataFrame:
    """Select the latest usable live copy of each file, falling back to the latest local copy.

    Live copies are ignored unless ``local_only`` is false. ``origin`` is ``none`` if no copy is
    usable. Records are counted before aggregation to avoid shuffling the file contents.

    If ``required`` is given, copies with all of those columns take precedence, and ``absent``
    lists the required columns missing from the selected copy.
    """
    origin = col("origin")
    is_live = (origin == "live") & lit(not local_only)
    is_eligible = _has_csv_text() & (is_live | (origin == "local"))
    record_count = greatest(size(csv_text.split_records(col("csv_text"))) - 1, lit(0))
    fields = [
        is_live.alias("live"),
        "file_id",
        "origin",
        record_count.alias("record_count"),
    ]
    if required:
        header = coalesce(
            _parse_header(csv_text.extract_header(col("csv_text"))), array()
        )
        missing_cols = array_join(array_except(lit(list(required)), header), ", ")
        fields = [
            (missing_cols == "").alias("complete"),
            *fields,
            missing_cols.alias("absent"),
        ]
    candidate = struct(*fields)
    return (
        _filter_known_tables(archive)
        .withColumns(
            {"copy": when(is_eligible, candidate), "failed": is_live & ~_has_csv_text()}
        )
        .groupBy("source_table", "file_name")
        .agg(
            F.max("copy").alias("chosen"), count_if("failed").alias("failed_downloads")
        )
        .selectExpr(
            "source_table",
            "file_name",
            "coalesce(chosen.origin, 'none') AS origin",
            "chosen.file_id",
            "coalesce(chosen.record_count, 0L) AS record_count",
            "failed_downloads",
            *(["chosen.absent"] if required else []),
        )
    )


def warn_of_failed_downloads(selected_copies: DataFrame) -> None:
    """Log one warning if any file in the result of ``choose_copies`` had a failed download."""
    affected = selected_copies.filter("failed_downloads > 0")
    n_files, n_not_live = affected.selectExpr(
        "count(*)", "count_if(origin != 'live')"
    ).first()
    if n_files:
        logger.warning(
            "downloads failed for %d files; %d have no live copy", n_files, n_not_live
        )


def read_archived_feed(
    archive: DataFrame, table_name: str, local_only: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read the preferred copies of a table's files and return the feed and quarantine entries.

    The feed's line numbers follow fetch order. If every copy of a file lacks a column, the selected
    copy's records are quarantined, since the absent fields would be mistaken for missing values.
    A file with no usable copy produces a single quarantine entry.
    """
    table = source_table(table_name)
    columns = EXPECTED_COLUMNS[table_name]
    files = archive.filter(col("source_table") == table.name)
    selected = materialize(choose_copies(files, local_only, required=columns))
    warn_of_failed_downloads(selected)
    metadata = _with_file_no(
        selected.selectExpr("file_id", "file_name AS source_file", "absent")
    )
    scanned = scan_files(files.join(selected, "file_id", "left_semi"), table_name)
    counts = selected.selectExpr("file_id", "record_count AS count")
    line_offset = col("file_no") * _MAX_RECORDS
    records = salted_join(
        scanned, metadata, ["file_id"], spread_by=["record_no"], counts=counts
    )
    records = materialize(records.withColumn("line_no", line_offset + col("record_no")))

    feed_columns = ["line_no", *columns, "source_file"]
    header_rejects = records.filter("absent != ''").select(
        row_as_json(feed_columns).alias("payload"),
        expr("'header lacks ' || absent AS error"),
    )
    file_rejects = metadata.filter("file_id IS NULL").select(
        row_as_json(["source_file"]).alias("payload"),
        lit("no usable copy").alias("error"),
    )
    rejects = header_rejects.union(file_rejects).withColumn(
        "source_table", lit(table.qualified_name)
    )
    return records.filter("absent = ''").select(feed_columns), rejects


def _with_file_no(files: DataFrame) -> DataFrame:
    """Add a ``file_no`` in ``file_id`` order that packs into 64 bits with a record number.

    Use ``file_id`` itself if all IDs fit, so a line number can be traced back to its file.
    """
    if files.filter(~col("file_id").between(-_MAX_FILES, _MAX_FILES - 1)).isEmpty():
        return files.withColumn("file_no", col("file_id").cast("bigint"))
    return materialize(add_dense_index(files, "file_id", "file_no"))


def _parse_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """Explode files into data records, with each column's header position in ``places``."""
    positions = transform(lit(columns), lambda column: array_position("header", column))
    return (
        files.withColumn("records", csv_text.split_records(col("csv_text")))
        .withColumn("header", _parse_header(get("records", 0)))
        .withColumn("places", positions.cast("array<int>"))
        # An inner explode would add a non-empty filter that splits every file a second time.
        .select("file_id", "source_table", "places", posexplode_outer("records"))
        .withColumnsRenamed({"pos": "record_no", "col": "record"})
        .filter("record_no > 0")
    )


def _parse_header(record: Column) -> Column:
    return transform(csv_text.split_fields(record), csv_text.unquote)


def _filter_known_tables(archive: DataFrame) -> DataFrame:
    return archive.filter(col("source_table").isin(*SOURCE_TABLES))


def _has_csv_text() -> Column:
    return expr("csv_text IS NOT NULL AND csv_text != ''")
