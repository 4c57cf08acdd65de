import json
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from fluebook.errors import ConstraintViolation, FeedRejected, MissingColumns
from fluebook.jobs import load, merge, quarantine
from fluebook.plans.rejects import parse_payloads
from fluebook.queries import loads
from fluebook.queries.expected import load_expected_sql
from fluebook.session import run_in_parallel
from fluebook.sources.csv_files import read_feed
from fluebook.sources.dataset import FEED_NAMES
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import MAX_WRITES_PER_PARTITION, Warehouse
from fluebook.tables import (
    ALLOWANCES,
    COUNTRY_CODES,
    EMISSIONS,
    REJECTED_ROWS,
    source_table,
)
from tests.event_log import measured
from tests.helpers import (
    EARLIER,
    NOW,
    assert_tables_equal,
    with_failing_column,
    feed,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_stored_df,
)

INSTALLATION_ID = "EU000001"
INSTALLATION_ROW = (INSTALLATION_ID, "Plant", "DE", "Power", None, None)
EMISSIONS_ROW = (INSTALLATION_ID, "2020", "kiln", "10", "2021-03-31")
NEGATIVE_EMISSIONS_ROW = (INSTALLATION_ID, "2020", "kiln", "-1", None)


def test_load_overwrites_table_and_quarantines_invalid_rows(spark, warehouse):
    warehouse.replace(
        EMISSIONS,
        create_stored_df(spark, EMISSIONS, [(INSTALLATION_ID, 2010, "old", 1.0, None)]),
    )
    feeds = {
        "emissions": feed(
            spark,
            "emissions",
            [EMISSIONS_ROW, NEGATIVE_EMISSIONS_ROW, NEGATIVE_EMISSIONS_ROW],
        )
    }
    for _ in range(2):
        assert load.load_feeds(warehouse, feeds, NOW) == {"emissions": 1}
    expected = (INSTALLATION_ID, 2020, "kiln", 10.0, date(2021, 3, 31), NOW, "feed.csv")
    assert collect_sorted_rows(warehouse.read(EMISSIONS)) == [expected]
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_ROWS), "id", "source_table", "error"
    )
    assert len(set(rejected_rows)) == 4
    assert {row[1:] for row in rejected_rows} == {
        ("raw.emissions", "verified_tonnes: range")
    }


def test_strict_load_of_valid_csv_quarantines_nothing(spark, warehouse, tmp_path):
    path = tmp_path / "allowances.csv"
    header = "note,surrendered_tonnes,year,installation_id,allocated_tonnes"
    path.write_text(f"{header}\nx,2,2020,{INSTALLATION_ID},1")
    load.load_feeds(
        warehouse, {"allowances": read_feed(spark, "allowances", str(path))}, NOW, True
    )
    assert collect_sorted_rows(warehouse.read(ALLOWANCES)) == [
        (INSTALLATION_ID, 2020, 1.0, 2.0, NOW, "allowances.csv")
    ]
    assert not warehouse.folder.exists("raw/rejected_rows")


@pytest.mark.parametrize(
    ("name", "sound", "faulty", "reason"),
    [
        (
            "emissions",
            EMISSIONS_ROW,
            NEGATIVE_EMISSIONS_ROW,
            "verified_tonnes range: 1",
        ),
        (
            "emissions",
            EMISSIONS_ROW,
            (*EMISSIONS_ROW[:4], "pending"),
            "unloadable rows: 1",
        ),
        (
            "installations",
            INSTALLATION_ROW,
            INSTALLATION_ROW,
            "installation_id unique: 2",
        ),
    ],
)
def test_strict_load_rejects_entire_feed_on_invalid_row(
    spark, warehouse, name, sound, faulty, reason
):
    load.load_feeds(warehouse, {name: feed(spark, name, [sound])}, EARLIER)
    with pytest.raises(FeedRejected, match=reason):
        load.load_feeds(
            warehouse, {name: feed(spark, name, [sound, faulty])}, NOW, strict=True
        )
    assert collect_sorted_rows(warehouse.read(source_table(name)), "_loaded_at") == [
        (EARLIER,)
    ]


def test_missing_required_column_aborts_load(spark, warehouse):
    with pytest.raises(MissingColumns, match="year"):
        load.load_feeds(
            warehouse, {"emissions": feed(spark, "emissions", []).drop("year")}, NOW
        )
    assert not warehouse.has(EMISSIONS)


def test_lookup_load_preserves_values_and_enforces_constraints(warehouse, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        'population,country_code,country_name\n0,NA,"Åland, Isles"\n', "utf-8"
    )
    for _ in range(2):
        assert load.load_country_codes(warehouse, str(path)) == 1
    path.write_text("country_code,country_name,population\nDE,,1\nDE,x,many\n")
    error_pattern = r"not_null of country_name \(1\), type of population \(1\), primary_key of key \(1\)"
    with pytest.raises(ConstraintViolation, match=error_pattern):
        load.load_country_codes(warehouse, str(path))
    assert collect_sorted_rows(warehouse.read(COUNTRY_CODES)) == [
        ("NA", "Åland, Isles", 0)
    ]


def test_unvalidated_feed_is_stored_only_if_constraints_pass(spark, warehouse):
    def try_store_years(*years):
        feed_df = feed(
            spark, "allowances", [("odd id", year, "-1", "2") for year in years]
        )
        return load.try_store_feed(warehouse, "allowances", feed_df, NOW)

    assert set(
        collect_sorted_rows(try_store_years("1999"), "violations", "written")
    ) == {(0, True)}
    assert collect_sorted_rows(
        try_store_years("2019", "2019.0", "x", "x").filter("violations > 0")
    ) == [
        ("primary_key", "key", 1, False),
        ("type", "year", 2, False),
    ]
    assert collect_sorted_rows(warehouse.read(ALLOWANCES)) == [
        ("odd id", 1999, -1.0, 2.0, NOW, "feed.csv")
    ]


def test_append_inserts_only_new_keys_and_is_idempotent(spark, warehouse):
    initial_df = warehouse.replace(
        ALLOWANCES,
        create_stored_df(spark, ALLOWANCES, [(INSTALLATION_ID, 2020, 1.0, 1.0)]),
    )
    feed_df = feed(
        spark,
        "allowances",
        [(INSTALLATION_ID, "2020", "9", "9"), (INSTALLATION_ID, "2021", "2", "2")],
    )
    assert [
        merge.append_new_rows(warehouse, "allowances", feed_df, NOW) for _ in range(2)
    ] == [1, 0]
    result_df = warehouse.read(ALLOWANCES)
    assert collect_sorted_rows(result_df, "_loaded_at", "allocated_tonnes") == [
        (EARLIER, 1.0),
        (NOW, 2.0),
    ]
    assert set(initial_df.inputFiles()) < set(result_df.inputFiles())


def test_upsert_rewrites_only_affected_partitions_and_ignores_stale_reports(
    spark, warehouse
):
    reporting_date = date(2021, 3, 31)
    existing_rows = [
        (INSTALLATION_ID, 2020, name, 1.0, reporting_date)
        for name in ("stale", "unchanged", "updated")
    ]
    existing_rows.append((INSTALLATION_ID, 2010, "untouched", 1.0, None))
    warehouse.replace(EMISSIONS, create_stored_df(spark, EMISSIONS, existing_rows))
    unaffected_files = warehouse.read(EMISSIONS, [2010]).inputFiles()
    reports = [
        (INSTALLATION_ID, "2021", "inserted", "2", None),
        (INSTALLATION_ID, "2020", "stale", "2", "2021-03-30"),
        (INSTALLATION_ID, "2020", "unchanged", "1", "2021-03-31"),
        (INSTALLATION_ID, "2020", "updated", "2", "2021-03-31"),
    ]
    feed_df = feed(spark, "emissions", reports)

    merged_df = merge.upsert_reports(warehouse, feed_df, NOW)
    assert merged_df.filter("action != activity_type").isEmpty()
    assert collect_sorted_rows(
        merged_df, "action", "verified_tonnes", "_loaded_at"
    ) == [
        ("inserted", 2.0, NOW),
        ("stale", 1.0, EARLIER),
        ("unchanged", 1.0, EARLIER),
        ("untouched", 1.0, EARLIER),
        ("updated", 2.0, NOW),
    ]
    merge.upsert_reports(warehouse, feed_df, NOW)
    assert_tables_equal(warehouse.read(EMISSIONS), merged_df.drop("action"))
    assert warehouse.read(EMISSIONS, [2010]).inputFiles() == unaffected_files


def test_backfill_overwrites_one_year_atomically(spark, warehouse):
    existing_rows = [
        (INSTALLATION_ID, year, "old", 1.0, None) for year in (2018, 2019, 2020)
    ]
    warehouse.replace(EMISSIONS, create_stored_df(spark, EMISSIONS, existing_rows))
    feed_df = materialize(
        feed(
            spark,
            "emissions",
            [EMISSIONS_ROW, (INSTALLATION_ID, "2018", "kiln", "5", None)],
        )
    )
    with pytest.raises(Exception, match="made-up task failure"):
        merge.backfill_year(
            warehouse, with_failing_column(feed_df, "source_file"), 2020, NOW
        )
    assert warehouse.read(EMISSIONS).filter("activity_type = 'old'").count() == 3

    assert [
        merge.backfill_year(warehouse, feed_df, year, NOW) for year in (2020, 2019)
    ] == [1, 0]
    actual = collect_sorted_rows(warehouse.read(EMISSIONS), "year", "activity_type")
    assert actual == [(2018, "old"), (2020, "kiln")]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_quarantined_payloads_contain_full_source_row(spark, folders, tables):
    rejected_df = loads.quarantine_rows(spark, folders[tables])
    expected = run_sql(folders[tables], load_expected_sql("unloadable_rows"))
    assert_tables_equal(rejected_df.drop("payload", "error"), expected)
    source_rows = {
        (f"raw.{name}", row["line_no"]): row
        for name, file in FEED_NAMES.items()
        for row in pq.read_table(f"{folders[tables]}/{file}.parquet").to_pylist()
    }
    for table, line_no, payload in collect_sorted_rows(
        rejected_df, "source_table", "line_no", "payload"
    ):
        assert json.loads(payload) == source_rows[table, line_no]


def test_quarantine_accepts_any_schema_and_replay_recovers_valid_rows(spark, warehouse):
    ddl = (
        "installation_id string, year int, activity_type string, verified_tonnes double"
    )
    df = create_df(
        spark,
        ddl,
        [(INSTALLATION_ID, year, "kiln", 1.5) for year in (9999, 2020, 2021, 2021)],
    )
    quarantine.quarantine(warehouse, df, "raw.emissions", "batch failed", NOW)
    rejected_df = warehouse.read(REJECTED_ROWS)
    assert len(set(collect_sorted_rows(rejected_df, "id"))) == 4

    emissions_df = create_stored_df(
        spark, EMISSIONS, [(INSTALLATION_ID, 2020, "kiln", 7.0, None)]
    )
    recovered_df = quarantine.replay_rejects(warehouse, rejected_df, emissions_df)
    assert collect_sorted_rows(recovered_df, "year", "already_stored") == [
        (2020, True),
        (2021, False),
    ]
    published_df = warehouse.read(quarantine.RECOVERED_REPORTS)
    assert collect_sorted_rows(published_df, "year", "verified_tonnes") == [(2021, 1.5)]


def test_quarantine_compacts_at_write_limit_and_keeps_ids_increasing(spark, warehouse):
    def stage_existing_reject(reject_id):
        reject_df = create_df(
            spark,
            REJECTED_ROWS.ddl,
            [(reject_id, "raw.emissions", "{}", "old", EARLIER)],
        )
        return warehouse.stage_append(REJECTED_ROWS, reject_df)

    warehouse.publish(
        *run_in_parallel(
            spark,
            *(
                partial(stage_existing_reject, n)
                for n in range(MAX_WRITES_PER_PARTITION)
            ),
        )
    )
    for error in ("second to last", "last"):
        quarantine.quarantine(warehouse, spark.range(1), "raw.emissions", error, NOW)
    quarantine_df = warehouse.read(REJECTED_ROWS)
    errors = [error for _, error in collect_sorted_rows(quarantine_df, "id", "error")]
    assert errors == ["old"] * MAX_WRITES_PER_PARTITION + ["second to last", "last"]
    assert len({file.split("/")[-2] for file in quarantine_df.inputFiles()}) == 3


def test_reject_ids_stay_unique_when_compaction_runs_between_feeds(spark, warehouse):
    def stage_existing_reject(reject_id):
        reject_df = create_df(
            spark,
            REJECTED_ROWS.ddl,
            [(reject_id, "raw.emissions", "{}", "old", EARLIER)],
        )
        return warehouse.stage_append(REJECTED_ROWS, reject_df)

    def create_invalid_feed(name, num_rows):
        invalid_exprs = (
            f"'?' AS {column}"
            for column in source_table(name).without_lineage().columns
        )
        return spark.range(num_rows).selectExpr(
            "id AS line_no", *invalid_exprs, "'f' AS source_file"
        )

    staging_tasks = (
        partial(stage_existing_reject, reject_id)
        for reject_id in range(MAX_WRITES_PER_PARTITION - 1)
    )
    warehouse.publish(*run_in_parallel(spark, *staging_tasks))
    for row_counts in ((30_000, 1, 1), (30_000, 30_000, 0)):
        feeds = {
            name: create_invalid_feed(name, n)
            for name, n in zip(FEED_NAMES, row_counts, strict=True)
        }
        load.load_feeds(warehouse, feeds, NOW)
    quarantine_df = warehouse.read(REJECTED_ROWS)
    assert (
        quarantine_df.select("id").distinct().count()
        == quarantine_df.count()
        == 90_001 + MAX_WRITES_PER_PARTITION
    )


def test_reject_ids_stay_unique_when_two_jobs_stage_before_publishing(spark, warehouse):
    writers = [warehouse, Warehouse(spark, warehouse.folder.path)]
    invalid_rows = [NEGATIVE_EMISSIONS_ROW] * 50
    feeds = {"emissions": feed(spark, "emissions", invalid_rows)}
    staged_writes = [quarantine.stage_rejects(writer, feeds, NOW) for writer in writers]
    for writer, writes in zip(writers, staged_writes, strict=True):
        writer.publish(*writes)
    assert len(set(collect_sorted_rows(warehouse.read(REJECTED_ROWS), "id"))) == 100


def test_valid_feed_is_parsed_once_and_trailing_invalid_row_is_detected(
    spark, warehouse, tmp_path
):
    reports = [
        (INSTALLATION_ID, "2020", f"route {n % 100}", "1", None) for n in range(20_000)
    ]
    valid_df = materialize(feed(spark, "emissions", reports).coalesce(1))
    with measured(spark, tmp_path) as metrics:
        load.load_feeds(warehouse, {"emissions": valid_df}, NOW)
    assert len(reports) < metrics.file_rows < 1.3 * len(reports) and not warehouse.has(
        REJECTED_ROWS
    )
    load.load_feeds(
        warehouse,
        {"emissions": feed(spark, "emissions", [*reports, NEGATIVE_EMISSIONS_ROW])},
        NOW,
    )
    assert warehouse.read(REJECTED_ROWS).count() == 1


def test_parse_payloads_extracts_only_strings_and_numbers_from_single_json_object(
    spark,
):
    cases = {'{"a": 2019}': "2019", ' {"a": "true"}\n': "true", '{"a": 1, "a": 2}': "2"}
    invalid_payloads = [
        '{"a": true}',
        '{"a": [1]}',
        '{"A": 1}',
        "{'a': 1}",
        '{"a": 1}, {"a": 1}',
        "",
        "7",
    ]
    cases |= dict.fromkeys(
        [*invalid_payloads, '{"a": 1} x', '{"a": 1}] x', '[{"a": 1}]']
    )
    payloads_df = create_df(spark, "id bigint, payload string", enumerate(cases))
    assert collect_sorted_rows(parse_payloads(payloads_df, ["a"])) == list(
        enumerate(cases.values())
    )
