from dataclasses import replace

import pytest

from fluebook.functions.instants import timestamp_literal
from fluebook.jobs.changes import IncrementalMart, apply_changes, refresh_from_changes
from fluebook.plans import marts
from fluebook.queries.expected import load_expected_sql
from fluebook.sources.dataset import Dataset
from fluebook.sources.scratch import materialize
from fluebook.tables import (
    ALLOWANCES,
    COUNTRY_CODES,
    COUNTRY_MART,
    EMISSIONS,
    INSTALLATIONS,
    TOP_EMITTER_MART,
)
from tests.helpers import (
    EARLIER,
    NOW,
    assert_tables_equal,
    with_failing_column,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_stored_df,
)

CHANGES_SCHEMA = (
    "change_id bigint, change_kind string, installation_id string, year int, "
    "activity_type string, verified_tonnes double, reporting_date date"
)


def build_out_of_order_batches_with_replay(changes):
    newer_batch = changes.filter("change_id >= 500")
    return [
        newer_batch,
        changes.filter("change_id < 500"),
        changes.limit(0),
        newer_batch,
    ]


def test_out_of_order_batches_produce_expected_emissions(spark, warehouse, folders):
    dataset = Dataset(spark, folders["awkward"])
    first_batch, *remaining_batches = build_out_of_order_batches_with_replay(
        dataset["emission_changes"]
    )
    warehouse.catalog.create_namespaces()
    apply_changes(warehouse, first_batch, start_from=dataset["emissions"])
    for batch in remaining_batches:
        current_df = apply_changes(warehouse, batch)
    assert_tables_equal(
        current_df, run_sql(folders["awkward"], load_expected_sql("changed_emissions"))
    )
    catalog_df = spark.table(
        f"{warehouse.catalog.namespace('staging')}.current_emissions"
    )
    assert_tables_equal(catalog_df, current_df)
    with pytest.raises(ValueError, match="started already"):
        apply_changes(warehouse, first_batch, start_from=dataset["emissions"])


def test_incremental_mart_matches_full_rebuild_with_out_of_order_batches(
    spark, warehouse, folders
):
    dataset = Dataset(spark, folders["awkward"])
    inputs = dataset["emissions"], dataset["installations"], dataset["country_codes"]
    mart = IncrementalMart.of_countries(warehouse, *inputs)
    with pytest.raises(RuntimeError, match="must be started"):
        mart.apply(dataset["emission_changes"])
    mart.start()
    expected_initial = run_sql(
        folders["awkward"], load_expected_sql("country_emissions")
    )
    assert_tables_equal(warehouse.read(COUNTRY_MART), expected_initial)
    for batch in build_out_of_order_batches_with_replay(dataset["emission_changes"]):
        updated_df = mart.apply(batch)
    expected_final = run_sql(
        folders["awkward"], load_expected_sql("changed_country_emissions")
    )
    assert_tables_equal(updated_df, expected_final)


def test_corrections_leave_no_floating_point_drift_in_totals(spark, warehouse):
    reports = [(2019, "x", 0.1), (2019, "y", 0.2), (2020, "x", 1e30), (2021, "x", 1.0)]
    mart = IncrementalMart.of_countries(
        warehouse,
        create_stored_df(
            spark, EMISSIONS, [("a", *report, None) for report in reports]
        ),
        create_stored_df(
            spark, INSTALLATIONS, [("a", "Plant", "DE", "Power", None, None)]
        ),
        COUNTRY_CODES.empty(spark),
    )
    mart.start()
    mart.apply(
        create_df(spark, CHANGES_SCHEMA, [(1, "delete", "a", 2019, "x", None, None)])
    )
    second_batch = [
        (2, "update", "a", 2019, "y", 0.0, None),
        (3, "update", "a", 2020, "x", 0.3, None),
        (4, "delete", "a", 2021, "x", None, None),
    ]
    updated_df = mart.apply(create_df(spark, CHANGES_SCHEMA, second_batch))
    columns = "year", "total_emissions_tonnes", "installation_count", "yoy_pct_change"
    assert collect_sorted_rows(updated_df, *columns) == [
        (2019, 0.0, 1, None),
        (2020, 0.3, 1, None),
    ]

    reloaded_mart = replace(
        mart, emissions=mart.emissions.withColumn("_loaded_at", timestamp_literal(NOW))
    )
    with pytest.raises(RuntimeError, match="must be started"):
        reloaded_mart.apply(create_df(spark, CHANGES_SCHEMA, second_batch))
    mart.start()
    assert collect_sorted_rows(
        mart.apply(create_df(spark, CHANGES_SCHEMA, second_batch)), *columns
    )[0] == (2019, 0.1, 1, None)


def test_incremental_mart_matches_full_rebuild_exactly_for_extreme_amounts(
    spark, warehouse
):
    amounts = [1e-11, 3e-11, 0.1234567890123, 1e15, 1e16]
    reports = [
        ("a", year, "x", tonnes, None) for year, tonnes in enumerate(amounts, 2015)
    ]
    installations_df = create_stored_df(
        spark, INSTALLATIONS, [("a", "Plant", "DE", "Power", None, None)]
    )
    country_codes_df = COUNTRY_CODES.empty(spark)
    initial_df = create_stored_df(spark, EMISSIONS, reports[:1])
    mart = IncrementalMart.of_countries(
        warehouse, initial_df, installations_df, country_codes_df
    )
    mart.start()
    changes = [
        (change_id, "insert", *report) for change_id, report in enumerate(reports[1:])
    ]
    annual_df = marts.registered_totals(
        create_stored_df(spark, EMISSIONS, reports), installations_df
    )
    rebuilt_df = marts.country_emissions(annual_df, country_codes_df)
    assert collect_sorted_rows(
        mart.apply(create_df(spark, CHANGES_SCHEMA, changes))
    ) == collect_sorted_rows(rebuilt_df)


def test_refresh_from_changes_handles_failures_replays_and_reloads(spark, warehouse):
    installations = [(f"p{n}", "Plant", "DE", "Power", None, None) for n in range(101)]
    reports = [(f"p{n}", 2020, "x", 1.0 + n, None) for n in range(101)]
    reports.append(("p0", 2010, "x", 1.0, None))
    rows_by_table = {
        INSTALLATIONS: installations,
        EMISSIONS: reports,
        ALLOWANCES: [],
        COUNTRY_CODES: [],
    }
    for table, rows in rows_by_table.items():
        warehouse.replace(table, create_stored_df(spark, table, rows))
    unaffected_partition_files = warehouse.read(EMISSIONS, [2010]).inputFiles()
    alerts = []

    def refresh_and_get_100th_emitter(changes, run_at):
        refresh_from_changes(
            warehouse, changes, run_at, lambda *alert: alerts.append(alert)
        )
        return collect_sorted_rows(
            warehouse.read(TOP_EMITTER_MART).filter("rank_in_year = 100")
        )[0][0]

    newer_changes = [(8, "delete", "p100", 2020, "x", None, None)]
    newer_changes.append((9, "update", "p9", 2020, "x", 7.5, None))
    batch = materialize(create_df(spark, CHANGES_SCHEMA, newer_changes))
    with pytest.raises(Exception, match="made-up task failure"):
        refresh_and_get_100th_emitter(with_failing_column(batch, "change_id"), NOW)
    assert len(alerts) == 1 and warehouse.read(EMISSIONS).count() == len(reports)

    assert refresh_and_get_100th_emitter(batch, NOW) == "p0"
    updated_df = warehouse.read(EMISSIONS)
    late_batch = create_df(
        spark,
        CHANGES_SCHEMA,
        [*newer_changes, (1, "insert", "p100", 2020, "x", 500.0, None)],
    )
    assert refresh_and_get_100th_emitter(late_batch, EARLIER) == "p0"
    assert_tables_equal(warehouse.read(EMISSIONS), updated_df)
    assert warehouse.read(EMISSIONS, [2010]).inputFiles() == unaffected_partition_files

    warehouse.replace(EMISSIONS, create_stored_df(spark, EMISSIONS, reports))
    assert refresh_and_get_100th_emitter(batch.limit(0), NOW) == "p1"
