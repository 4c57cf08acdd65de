"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from fluebook.sources.dataset import STREAM_SCHEMAS
from fluebook.tables import SOURCE_TABLES
from tests.helpers import NOW, create_arrow_table

SCHEMAS = {
    **STREAM_SCHEMAS,
    "installation_feed": (
        "line_no bigint, installation_id string, name string, country_code string, sector string, "
        "latitude string, longitude string, source_file string"
    ),
}

INSTALLATION_IDS = [f"EU{number:06d}" for number in range(1, 19)] + [
    "EU1000000",
    "eu000001",
    "EU000002 ",
]
COUNTRY_CODE_VALUES = ["DE", "DE", "FR", "IE", "LU", "de", "XA", ""]
SECTORS = [
    "Power",
    "power",
    "Power ",
    "Builders' Materials",
    "Zement, Kalk",
    "\U0001f3ed",
    "Ａ",
]
INSTALLATION_NAMES = [
    *("Köln", "KÃ¶ln", "KÃ\x83Â¶ln", "a â€“ b"),
    *(" pad ", 'say "hi"', "a\\", "x\r\ny", "x\ry", "", "#1"),
]
ACTIVITIES = ["kiln", "kiln ", "Kiln", "route 7"]
DATES = [
    None,
    date(2021, 3, 31),
    date(2021, 4, 1),
    date(1500, 2, 28),
    date(9999, 12, 31),
]
MISSING_VALUES = [None, "", "NA", "n/a", "#N/A N/A", "null", "NaN", "-1.#IND"]

# For each feed column: (valid values, invalid or borderline values).
CELL_VALUES_BY_COLUMN = {
    "installation_id": (
        INSTALLATION_IDS[:6],
        ["EU12345", "eu000001", "EU000001\n", " EU000001", "EU٠٠٠٠٠١"],
    ),
    "name": (INSTALLATION_NAMES[:-2], [" ", "NA "]),
    "country_code": (["DE", "FR", "LU"], ["de", "DE ", "GB"]),
    "sector": (SECTORS, [" "]),
    "latitude": (["50.5", "-90", "9e1", None], ["90.0001", "north", "Infinity"]),
    "longitude": (["8", "-180", "180.", "NA"], ["-180.5", "8,5", "1e999"]),
    "year": (
        ["2018", "2019", "2019.7", " 2020 ", "2.021e3", "2022", "2005", "2100.9"],
        ["2004.9", "2101", "3e10", "-0.5", "FY19", "2019\t", "2147483647.5"],
    ),
    "activity_type": (ACTIVITIES[:3], [" "]),
    "verified_tonnes": (
        ["0", "-0", "10", "+.5", "1e3", " 12 ", "250."],
        ["-1", "1,000", "1d", "0x1p3", "inf", "1e999", ".", "1e", "١"],
    ),
    "reporting_date": (
        ["2021-03-31", "2021-04-01", "2020-02-29", "1500-02-28", None],
        [
            "2021-02-29",
            "2021-3-31",
            "2021-03-31 ",
            "0000-01-01",
            "31/03/2021",
            "pending",
        ],
    ),
}
CELL_VALUES_BY_COLUMN["allocated_tonnes"] = CELL_VALUES_BY_COLUMN[
    "surrendered_tonnes"
] = CELL_VALUES_BY_COLUMN["verified_tonnes"]


def write_tables(folder: Path, empty: bool = False) -> str:
    for name, table in generate_tables().items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def generate_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = Random(seed)
    units = [None, "t", "tonnes", "kt", "Mt", "KT", "kt "]
    rows_by_table = {
        "installation_feed": _generate_feed_rows(rng, "installations", 40, list),
        "emission_feed": _generate_feed_rows(
            rng, "emissions", 600, lambda: [rng.choice(units), None]
        ),
        "allowance_feed": _generate_feed_rows(rng, "allowances", 150, list),
        "installations": [
            (
                installation_id,
                *_generate_installation_attributes(rng),
                *_generate_lineage(rng),
            )
            for installation_id in INSTALLATION_IDS[2:]
        ],
        "emissions": _generate_emissions(rng),
        "allowances": [
            (
                installation_id,
                year,
                _generate_amount(rng),
                _generate_amount(rng),
                *_generate_lineage(rng),
            )
            for installation_id in INSTALLATION_IDS
            for year in rng.sample(range(2012, 2025), 8)
        ],
        "country_codes": [("DE", "Ländle, Free", 80), ("FR", "NA", 60), ("LU", " ", 0)],
        "rejected_rows": _generate_rejected_rows(rng),
        "source_files": _generate_source_files(rng),
        "installation_extracts": _generate_extracts(rng),
        "emission_changes": _generate_changes(rng),
    }
    return {
        name: create_arrow_table(SCHEMAS[name], rng.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def _cells(rng: Random, table_name: str) -> dict[str, str | None]:
    columns = SOURCE_TABLES[table_name].without_lineage().columns
    return {
        c: rng.choice(
            rng.choices([*CELL_VALUES_BY_COLUMN[c], MISSING_VALUES], [88, 8, 4])[0]
        )
        for c in columns
    }


def _generate_feed_rows(
    rng: Random, table_name: str, num_rows: int, generate_extra_values
) -> list[tuple]:
    # Space the line numbers so that duplicates of a key span several line chunks.
    line_numbers = range(0, num_rows * 5_000, 5_000)
    return [
        (
            line_no,
            *_cells(rng, table_name).values(),
            *generate_extra_values(),
            f"part {line_no // 10_000}.csv",
        )
        for line_no in line_numbers
    ]


def _generate_installation_attributes(rng: Random) -> tuple:
    coordinates = rng.choice(
        [(None, None), (50.0, None), (0.0, 0.0), (50.0, 8.0), (50.001, 8.0)]
    )
    return (
        rng.choice(INSTALLATION_NAMES),
        rng.choice(COUNTRY_CODE_VALUES),
        rng.choice(SECTORS),
        *coordinates,
    )


def _generate_lineage(rng: Random) -> tuple:
    return (
        NOW + timedelta(days=rng.choice([-40, -7, 0]), microseconds=1_500_000),
        "stored.csv",
    )


def _generate_amount(rng: Random) -> float:
    return rng.choices(
        [0.0, 100.0, -8.0, 1.5e8, rng.randrange(4000) / 4], [15, 15, 3, 1, 66]
    )[0]


def _generate_emissions(rng: Random) -> list[tuple]:
    rows = []
    for i, installation_id in enumerate(INSTALLATION_IDS):
        years = rng.sample(
            [1999, *range(2012, 2024), 2026, 2027], rng.choice([1, 3, 9, 14, 15])
        )
        is_constant = i % 5 == 0
        for year in years:
            for activity in rng.sample(
                ACTIVITIES, 1 if is_constant else rng.choice([1, 1, 2])
            ):
                amount = 100.0 if is_constant else _generate_amount(rng)
                rows.append(
                    (
                        installation_id,
                        year,
                        activity,
                        amount,
                        rng.choice(DATES),
                        *_generate_lineage(rng),
                    )
                )
    return rows


def _generate_rejected_rows(rng: Random) -> list[tuple]:
    rows = []
    for i in range(160):
        cells = _cells(rng, "emissions")
        cells[rng.choice([*cells, "extra"])] = rng.choice(
            [2019, 12.5, True, [1], {"a": 1}, None]
        )
        valid_json = json.dumps(_cells(rng, "emissions"))
        malformed_payloads = [f"[{valid_json}]", valid_json[:-1], valid_json + "x"]
        payload = rng.choice(
            [valid_json, valid_json, json.dumps(cells), *malformed_payloads]
        )
        loaded_at = datetime(2024, 12, 30, 6, tzinfo=UTC) + timedelta(
            weeks=rng.randrange(-2, 12), microseconds=rng.choice([-1, 0, 0, 10**11])
        )
        source = rng.choice(["raw.emissions", "raw.emissions", "raw.allowances"])
        rows.append((i * 3 - 5, source, payload, rng.choice(SECTORS[-3:]), loaded_at))
    return rows


def _generate_source_files(rng: Random) -> list[tuple]:
    rows = []
    for file_id in range(90):
        name = rng.choice(list(SOURCE_TABLES))
        text = rng.choice(
            [None, "", "\ufeff", "\r\n\n", *[generate_csv_text(rng, name)] * 8]
        )
        table_name = rng.choices([name, "transfers"], [9, 1])[0]
        origin = rng.choice(["live", "local"])
        rows.append(
            (file_id, table_name, f"file {rng.randrange(12)}.csv", origin, text)
        )
    return rows


def generate_csv_text(rng: Random, table_name: str, complete: bool = False) -> str:
    """Generate CSV with random column order, quoting and line endings; ``complete`` keeps all columns."""
    columns = [
        *SOURCE_TABLES[table_name].without_lineage().columns,
        'a "note", long',
        "Year",
    ]
    header = rng.sample(columns, len(columns) - (0 if complete else rng.randrange(3)))
    records = [header]
    for _ in range(rng.randrange(7)):
        cells = _cells(rng, table_name)
        record = [
            cells.get(column, rng.choice(INSTALLATION_NAMES)) for column in header
        ]
        records.append(rng.choice([record, record, record[:2], [*record, "surplus"]]))
    text = io.StringIO()
    text.write(rng.choice(["", "", "\ufeff", "\n"]))
    for record in records:
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        text.write(
            line.getvalue().removesuffix("\r\n") + rng.choice(["\n", "\r\n", "\n\r\n"])
        )
    return rng.choice([text.getvalue(), text.getvalue().rstrip("\r\n")])


def _generate_extracts(rng: Random) -> list[tuple]:
    year_starts = [datetime(year, 1, 1, tzinfo=UTC) for year in (2016, 2019, 2022)]
    extract_times = sorted(
        [*year_starts, *(start - timedelta(microseconds=1) for start in year_starts)]
    )
    rows = []
    for installation_id in INSTALLATION_IDS[1:]:
        versions = [
            _generate_installation_attributes(rng),
            _generate_installation_attributes(rng),
        ]
        versions.append((*versions[0][:3], 1.0, 1.0))
        for extracted_at in rng.sample(
            [*extract_times, datetime(2019, 7, 1, tzinfo=UTC)], rng.choice([1, 4, 7])
        ):
            rows += [
                (installation_id, extracted_at, *rng.choice(versions))
            ] * rng.choice([1, 1, 3])
    return rows


def _generate_changes(rng: Random) -> list[tuple]:
    rows = []
    for change_id in rng.sample(range(-50, 900), 400):
        operation = rng.choice(
            ["insert", "update", "update", "delete", "delete", "DELETE"]
        )
        key = (
            rng.choice(INSTALLATION_IDS[:8]),
            rng.choice([1999, 2021, 2022, 2024]),
            rng.choice(ACTIVITIES),
        )
        tonnes = (
            None
            if operation == "delete" or rng.random() < 0.1
            else _generate_amount(rng)
        )
        event_time = datetime(2025, 3, 5, 18, tzinfo=UTC) + timedelta(
            minutes=30 * rng.randrange(40),
            weeks=rng.randrange(2),
            microseconds=rng.randrange(2),
        )
        lag = timedelta(seconds=rng.choice([-1.5, 0, 3600, 3600.9, 3601, 700_000]))
        change = (
            change_id,
            operation,
            *key,
            tonnes,
            rng.choice(DATES),
            event_time,
            event_time + lag,
        )
        rows += [change] * rng.choice([1, 1, 2])
    return rows
