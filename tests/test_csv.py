"""Test the CSV readers against Python's csv module and check that exports round-trip."""

import csv
import io
import logging
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from fluebook.errors import FeedRejected, MissingColumns
from fluebook.functions.cells import MISSING_TOKENS
from fluebook.jobs.load import load_archive
from fluebook.queries import feeds, loads
from fluebook.queries.expected import load_expected_sql
from fluebook.sources import csv_archive, csv_export, csv_files
from fluebook.sources.csv_archive import EXPECTED_COLUMNS
from fluebook.sources.dataset import Dataset
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import ALLOWANCES, EMISSIONS, INSTALLATIONS, REJECTED_ROWS
from tests.awkward import SCHEMAS, generate_csv_text, write_tables
from tests.helpers import (
    NOW,
    create_arrow_table,
    assert_tables_equal,
    with_failing_column,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_stored_df,
)

HEADER = "installation_id,year,allocated_tonnes,surrendered_tonnes\n"
parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


def parse(text):
    """Parse CSV text into its header and data records."""
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    return header, records


def extract_cells(header, record, columns):
    cells = (dict(zip(header, record, strict=False)).get(column) for column in columns)
    return tuple(None if cell in MISSING_TOKENS else cell for cell in cells)


def read_archived_files(folder):
    files = pq.read_table(f"{folder}/source_files.parquet").to_pylist()
    return [file for file in files if file["source_table"] in EXPECTED_COLUMNS]


def group_copies_by_name(folder):
    copies = {}
    for file in read_archived_files(folder):
        copies.setdefault((file["source_table"], file["file_name"]), []).append(file)
    return copies


def select_preferred_copy(copies):
    usable_copies = (copy for copy in copies if copy["csv_text"])
    return max(
        usable_copies,
        key=lambda copy: (copy["origin"] == "live", copy["file_id"]),
        default=None,
    )


def create_archive_df(spark, text):
    return create_df(
        spark, SCHEMAS["source_files"], [(1, "installations", "a.csv", "live", text)]
    )


@parametrize_datasets
def test_archived_files_are_read_by_header(spark, folders, tables):
    scanned_df = feeds.csv_scan(spark, folders[tables])
    expected = []
    for file in read_archived_files(folders[tables]):
        header, records = parse(file["csv_text"] or "")
        for record_no, record in enumerate(records, 1):
            cells = extract_cells(header, record, scanned_df.columns[3:])
            expected.append((file["file_id"], record_no, file["source_table"], *cells))
    assert len(scanned_df.columns) == 15
    assert collect_sorted_rows(scanned_df) == sorted(expected)


@parametrize_datasets
def test_header_drift(spark, folders, tables):
    expected = []
    for file in (
        file for file in read_archived_files(folders[tables]) if file["csv_text"]
    ):
        header = set(parse(file["csv_text"])[0])
        expected_columns = set(EXPECTED_COLUMNS[file["source_table"]])
        for column in header ^ expected_columns:
            location = file["file_id"], column, file["source_table"], file["file_name"]
            expected.append(
                (
                    *location,
                    "absent" if column in expected_columns else "extra",
                    not expected_columns <= header,
                )
            )
    assert collect_sorted_rows(feeds.header_drift(spark, folders[tables])) == sorted(
        expected
    )


@parametrize_datasets
def test_prefers_latest_usable_live_copy_over_local(spark, folders, tables, caplog):
    expected = []
    for file_key, copies in group_copies_by_name(folders[tables]).items():
        selection = ("none", None, 0)
        if preferred_copy := select_preferred_copy(copies):
            selection = (
                preferred_copy["origin"],
                preferred_copy["file_id"],
                len(parse(preferred_copy["csv_text"])[1]),
            )
        failed_downloads = sum(
            copy["origin"] == "live" and not copy["csv_text"] for copy in copies
        )
        expected.append((*file_key, *selection, failed_downloads))
    assert collect_sorted_rows(feeds.source_fallback(spark, folders[tables])) == sorted(
        expected
    )
    assert ("downloads failed" in caplog.text) == any(row[-1] for row in expected)


@parametrize_datasets
def test_every_archived_file_is_loaded_or_rejected(
    spark, warehouse, folders, tables, tmp_path
):
    columns, feed_rows, expected_rejections, selected_files = (
        EXPECTED_COLUMNS["emissions"],
        [],
        [],
        [],
    )
    for (table, file_name), copies in group_copies_by_name(folders[tables]).items():
        complete_copies = [
            c for c in copies if set(columns) <= set(parse(c["csv_text"] or "")[0])
        ]
        if table == "emissions" and complete_copies:
            selected_files.append(select_preferred_copy(complete_copies))
        elif table == "emissions":
            preferred_copy = select_preferred_copy(copies)
            expected_rejections += [(file_name,)] * (
                len(parse(preferred_copy["csv_text"])[1]) if preferred_copy else 1
            )
    for file in sorted(selected_files, key=lambda file: file["file_id"]):
        header, records = parse(file["csv_text"])
        feed_rows += [
            (*extract_cells(header, r, columns), None, None, file["file_name"])
            for r in records
        ]
    feed_table = create_arrow_table(
        SCHEMAS["emission_feed"], [(n, *row) for n, row in enumerate(feed_rows)]
    )
    pq.write_table(
        feed_table, f"{write_tables(tmp_path, empty=True)}/emission_feed.parquet"
    )
    expected = run_sql(tmp_path, load_expected_sql("loaded_emissions"))
    assert_tables_equal(loads.load_archived_emissions(spark, folders[tables]), expected)

    archive_df = Dataset(spark, folders[tables])["source_files"]
    load_archive(warehouse, archive_df, "emissions", NOW, local_only=False)
    rejected_df = warehouse.read(REJECTED_ROWS).filter(
        "error RLIKE '^header lacks |^no usable copy'"
    )
    assert collect_sorted_rows(
        rejected_df.selectExpr("json_tuple(payload, 'source_file')")
    ) == sorted(expected_rejections)


@pytest.mark.parametrize("hopeless", [None, "year\n2020\n"])
def test_strict_load_prefers_complete_copy_and_preserves_table_on_rejection(
    spark, warehouse, hopeless
):
    def run_strict_load(*copies):
        files = [(file_id, "allowances", *copy) for file_id, copy in enumerate(copies)]
        archive_df = create_df(spark, SCHEMAS["source_files"], files)
        return load_archive(
            warehouse, archive_df, "allowances", NOW, strict=True, local_only=False
        )

    valid_copy = ("a.csv", "local", f"{HEADER}EU000001,2020,1,1\n")
    assert run_strict_load(valid_copy, ("a.csv", "live", "year\n2020\n")) == 1
    with pytest.raises(FeedRejected):
        run_strict_load(("b.csv", "live", hopeless))
    assert (
        warehouse.read(ALLOWANCES).count() == warehouse.read(REJECTED_ROWS).count() == 1
    )


def test_later_files_take_precedence_across_full_file_id_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    warehouse = Warehouse(session, str(tmp_path))
    file_ids = [-(2**63), -5, 7, 2**33 - 1, 2**33, 10**11, 10**11 + 1, 2**62, 2**63 - 1]
    files = [(8, "allowances", "failed.csv", "local", None)]
    for i, file_id in enumerate(file_ids):
        lines = (
            f"EU00000{i},2020,{i},0\nEU00000{i},2020,{i},1\nEU00000{i + 1},2020,9,9\n"
        )
        files.append((file_id, "allowances", f"{9 - i}.csv", "local", HEADER + lines))
    load_archive(
        warehouse, create_df(session, SCHEMAS["source_files"], files), "allowances", NOW
    )
    columns = "installation_id", "allocated_tonnes", "surrendered_tonnes"
    expected = [(f"EU00000{i}", i, 1) for i in range(9)] + [("EU000009", 9, 9)]
    assert collect_sorted_rows(warehouse.read(ALLOWANCES), *columns) == expected
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS), "error") == [
        ("no usable copy",)
    ]


def test_live_copies_are_disabled_by_default(spark, folders):
    selected_df = csv_archive.choose_copies(
        Dataset(spark, folders["awkward"])["source_files"]
    )
    assert set(collect_sorted_rows(selected_df, "origin", "failed_downloads")) == {
        ("local", 0),
        ("none", 0),
    }


def test_large_file_scan_matches_default_scan(spark, folders):
    archive_df = Dataset(spark, folders["awkward"])["source_files"]
    large_file_df = csv_archive.scan_files(
        archive_df, "emissions", large_file_bytes=200
    )
    assert_tables_equal(large_file_df, csv_archive.scan_files(archive_df, "emissions"))


def test_preserves_long_fields_unescaped_quotes_and_bare_carriage_returns(spark):
    long_field = 'ab"",\r\n' * 100_000
    scanned_df = csv_archive.scan_files(
        create_archive_df(spark, f'name,sector\n"{long_field}",x\n5" pipe,a\rb\r')
    )
    assert collect_sorted_rows(scanned_df, "record_no", "name", "sector") == [
        (1, long_field.replace('""', '"'), "x"),
        (2, '5" pipe', "a\rb\r"),
    ]


def test_scan_rejects_unknown_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="transfers"):
        csv_archive.scan_files(create_archive_df(spark, ""), "transfers")
    with pytest.raises(ValueError, match="transfers"):
        csv_files.scan_folder(spark, "transfers", str(tmp_path))


def test_folder_scan_uses_per_file_headers(spark, tmp_path):
    rng, expected = Random(3), []
    (tmp_path / "empty.csv").touch()
    for i in range(30):
        file_name = f"plants [{i:02d}]+ü%.csv"
        text = generate_csv_text(rng, "installations", complete=i % 2 == 0)
        (tmp_path / file_name).write_bytes(text.encode())
        header, records = parse(text)
        for record_no, record in enumerate(records, 1):
            cells = extract_cells(header, record, EXPECTED_COLUMNS["installations"])
            expected.append((file_name, record_no, *cells))
    scanned_df = csv_files.scan_folder(spark, "installations", str(tmp_path))
    assert collect_sorted_rows(scanned_df) == expected


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_folder_scan_matches_archive_scan(spark, folders, tmp_path, name):
    for file in read_archived_files(folders["sample"]):
        if file["source_table"] == name:
            (tmp_path / str(file["file_id"])).write_bytes(
                (file["csv_text"] or "").encode()
            )
    archive_scan_df = csv_archive.scan_files(
        Dataset(spark, folders["sample"])["source_files"], name
    )
    columns = ["string(file_id) AS source_file", "record_no", *EXPECTED_COLUMNS[name]]
    folder_scan_df = csv_files.scan_folder(spark, name, str(tmp_path))
    assert_tables_equal(folder_scan_df, archive_scan_df.selectExpr(*columns))


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            HEADER + "".join(f'"{name}",{n},1,1\r\n' for n in range(500))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    df = csv_files.read_feed(session, "allowances", str(tmp_path))
    start_lines = {"a": 1, "b": csv_files.LINES_PER_FILE + 1}
    expected = [
        (start + n, file_name, str(n))
        for file_name, start in start_lines.items()
        for n in range(500)
    ]
    assert collect_sorted_rows(df, "line_no", "installation_id", "year") == expected
    assert (
        len(df.inputFiles()) > 10
    ), "each split should have been parsed by a task of its own"


def test_preserves_wide_file_columns_and_trusted_line_numbers(spark, tmp_path):
    extra_columns = [f"x.{i}" for i in range(20)]
    (tmp_path / "wide.csv").write_text(
        f"{','.join(extra_columns)},line_no,year\n{'v,' * 20}70,2020\n"
    )
    df = csv_files.read_csv(spark, str(tmp_path), ["year"], trusted=["line_no"])
    assert collect_sorted_rows(df, "line_no", "year", "x.19") == [(70, "2020", "v")]


def test_renames_untrusted_columns_that_collide_with_metadata(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,year,source_file\nA-7,2020,b.csv\n")
    df = csv_files.read_csv(spark, str(tmp_path), ["year"])
    columns = "line_no", "source_file", "delivered_line_no", "delivered_source_file"
    assert collect_sorted_rows(df, *columns) == [(1, "a.csv", "A-7", "b.csv")]


def test_missing_column_error_includes_file_name(spark, tmp_path):
    (tmp_path / "good.csv").write_text(HEADER)
    (tmp_path / "bad.csv").write_text(HEADER.replace("year", "Year"))
    with pytest.raises(MissingColumns, match="bad.csv lacks year"):
        csv_files.read_feed(spark, "allowances", str(tmp_path))


@pytest.mark.parametrize(
    ("live", "switch", "read", "warned"),
    [
        ("live", {}, "local", False),
        ("live", {"local_only": False}, "live", False),
        ("absent", {"local_only": False}, "local", True),
        ("empty", {"local_only": False}, "local", True),
    ],
)
def test_local_file_fallback(spark, tmp_path, caplog, live, switch, read, warned):
    for name, text in {
        "live": HEADER + "1\n",
        "local": HEADER + "2\n",
        "empty": " \n",
    }.items():
        (tmp_path / name).write_text(text)
    paths = str(tmp_path / "local"), str(tmp_path / live)
    with caplog.at_level(logging.WARNING):
        df = csv_files.read_feed_with_fallback(spark, "allowances", *paths, **switch)
    assert collect_sorted_rows(df, "source_file") == [(read,)]
    assert ("live source of allowances failed" in caplog.text) == warned


def test_each_export_partition_contains_one_country(spark, folders, tmp_path):
    dataset = Dataset(spark, folders["awkward"])
    path = csv_export.export_by_country(
        dataset["emissions"], dataset["installations"], str(tmp_path)
    )
    codes_by_partition = {}
    for file in Path(path.removeprefix("file:")).glob("*/*.csv"):
        header, records = parse(file.read_bytes().decode())
        assert header == list(csv_export.COLUMNS)
        codes_by_partition.setdefault(file.parent.name.lower(), set()).update(
            record[3] for record in records
        )
    assert (
        codes_by_partition["country=de"] == {"DE"}
        and {"de"} in codes_by_partition.values()
    )
    assert all(len(codes) == 1 for codes in codes_by_partition.values())


def test_export_round_trips_arbitrary_names_and_amounts(spark, tmp_path):
    # The names are random strings of characters that can break CSV parsing.
    rng, alphabet = Random(1), '\0\ufeff\r\n",\\ \t#a\x85\u2028\U0001f3ed'
    names = {str(n): "".join(rng.choices(alphabet, k=n % 6)) for n in range(2000)}
    amounts = {key: rng.random() * 10.0 ** rng.randrange(-9, 25) for key in names}
    installations = [
        (key, name, "DE", "Power", None, None) for key, name in names.items()
    ]
    reports = [(key, 2020, "kiln", amount, None) for key, amount in amounts.items()]
    inputs = create_stored_df(spark, EMISSIONS, reports), create_stored_df(
        spark, INSTALLATIONS, installations
    )
    path = csv_export.export_by_country(*inputs, str(tmp_path))
    exported_df = csv_export.read_export(spark, path)
    actual = collect_sorted_rows(
        exported_df, "installation_id", "installation_name", "verified_tonnes"
    )
    assert actual == sorted((key, names[key], amounts[key]) for key in names)
    reingested_df = csv_files.read_csv(spark, f"{path}/country=DE", [])
    assert (
        dict(collect_sorted_rows(reingested_df, "installation_id", "installation_name"))
        == names
    )


def test_rerun_overwrites_export_only_on_success(spark, folders, tmp_path):
    dataset = Dataset(spark, folders["awkward"])
    output_path = str(tmp_path / "export")
    emissions_df = dataset["emissions"]
    installations_df = dataset["installations"]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "_readme").write_text("not ours")

    def read_exported_codes() -> list[str]:
        files = (tmp_path / "export").rglob("*.csv")
        return [
            record[3]
            for file in files
            for record in parse(file.read_bytes().decode())[1]
        ]

    csv_export.export_by_country(emissions_df, installations_df, output_path)
    de_codes = [code for code in read_exported_codes() if code == "DE"]
    csv_export.export_by_country(
        emissions_df, installations_df.filter("country_code = 'DE'"), output_path, 5
    )
    with pytest.raises(Exception, match="made-up task failure"):
        csv_export.export_by_country(
            with_failing_column(emissions_df, "year"), installations_df, output_path
        )
    assert read_exported_codes() == de_codes
    assert (
        len(list((tmp_path / "export" / "country=DE").glob("*.csv")))
        >= len(de_codes) / 5
        > 1
    )
    assert (tmp_path / "export" / "_readme").exists()
