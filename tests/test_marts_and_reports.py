import json
from collections import Counter
from datetime import date, timedelta

import pytest

from fluebook.errors import DataTestsFailed
from fluebook.operators import enrich
from fluebook.plans import audits, compliance, data_tests, marts, movements, reports
from fluebook.plans.reports import Selection
from fluebook.queries import dashboard, models
from fluebook.queries.expected import load_expected_sql
from fluebook.tables import ALLOWANCES, COUNTRY_CODES, EMISSIONS, INSTALLATIONS
from tests.helpers import NOW, create_df, collect_sorted_rows, run_sql, create_stored_df

ANNUAL_EMISSIONS_SCHEMA = (
    "installation_id string, year int, total_emissions_tonnes double, country_code string, "
    "sector string"
)


def test_yoy_spans_missing_years_in_mart_but_not_in_overview(spark):
    totals = {2018: 0.0, 2019: 100.0, 2021: 150.0, 2022: 300.0}
    annual_df = create_df(
        spark,
        ANNUAL_EMISSIONS_SCHEMA,
        [("a", year, t, "DE", "Power") for year, t in totals.items()],
    )
    mart_df = marts.country_emissions(
        annual_df, create_df(spark, COUNTRY_CODES.ddl, [("DE", "Germany", 50)])
    )
    assert collect_sorted_rows(
        mart_df, "year", "emissions_per_capita", "yoy_pct_change"
    ) == [
        (2018, 0, None),
        (2019, 2, None),
        (2021, 3, 50),
        (2022, 6, 100),
    ]
    year_ranges = [(2000, 2019), (2000, 2021), (2000, 2030), (2022, 2022), (1990, 1995)]
    overview_df = reports.overview_kpis(mart_df, year_ranges)
    assert collect_sorted_rows(overview_df, "year_min", "latest_year", "yoy_pct") == [
        (2000, 2019, 0),
        (2000, 2021, 0),
        (2000, 2022, 100),
        (2022, 2022, 0),
    ]


def test_compliance_gap_counts_allowances_once_and_excludes_unmatched_emissions(spark):
    installations_df = create_stored_df(
        spark, INSTALLATIONS, [("a", "Plant", "DE", "Power", None, None)]
    )
    emission_rows = [
        ("a", 2020, "x", 30.0, None),
        ("a", 2020, "y", 40.0, None),
        ("a", 2022, "x", 9.0, None),
    ]
    totals_df = marts.installation_totals(
        create_stored_df(spark, EMISSIONS, emission_rows)
    )
    allowances_df = create_stored_df(
        spark, ALLOWANCES, [("a", 2020, 100.0, 70.0), ("a", 2021, 5.0, 0.0)]
    )
    gap_df = marts.compliance_gap(allowances_df, totals_df, installations_df)
    assert collect_sorted_rows(gap_df) == [
        ("DE", 2020, 100, 70, 70, 30),
        ("DE", 2021, 5, 0, 0, 5),
    ]


def test_rank_emitters_breaks_ties_by_id_and_keeps_top_100(spark):
    annual_df = create_df(
        spark,
        ANNUAL_EMISSIONS_SCHEMA,
        [(f"{n:03d}", 2020, 1.0, "DE", "Power") for n in range(101)],
    )
    ranked_df = marts.rank_emitters(annual_df)
    expected = [(f"{n:03d}", n + 1) for n in range(100)]
    assert collect_sorted_rows(ranked_df, "installation_id", "rank_in_year") == expected
    assert reports.top_emitters_for_year(ranked_df, 2020).count() == 20
    assert reports.top_emitters_for_year(ranked_df, 2019).isEmpty()


def test_previous_ranks_are_exact_outside_top_n_and_with_ties(spark):
    rows = [
        (f"{n:03d}", year, float((n * year) % 37 - 5), "DE", "Power")
        for n in range(400)
        for year in (2019, 2020, 2021)
        if (n + year) % 9
    ]
    ranks = {}
    for year in (2019, 2020, 2021):
        ordered = sorted((-row[2], row[0]) for row in rows if row[1] == year)
        ranks |= {
            (installation_id, year): rank
            for rank, (_, installation_id) in enumerate(ordered, 1)
        }
    top_keys = [key for key, rank in ranks.items() if rank <= 16]
    expected = [
        (installation_id, year, ranks.get((installation_id, year - 1)))
        for installation_id, year in top_keys
    ]
    movement_df = movements.top_emitter_movement(
        create_df(spark, ANNUAL_EMISSIONS_SCHEMA, rows), count=16
    )
    assert collect_sorted_rows(
        movement_df, "installation_id", "year", "previous_rank"
    ) == sorted(expected)


def test_empty_filter_selects_all_rows_and_filter_values_match_exactly(spark):
    country_sectors = [("DE", "Power"), ("de", "Power"), ("FR", "Glass")]
    mart_df = marts.sector_trends(
        create_df(
            spark,
            ANNUAL_EMISSIONS_SCHEMA,
            [("a", 2020, 1.0, *pair) for pair in country_sectors],
        )
    )

    def collect_totals(**filters):
        return collect_sorted_rows(
            reports.sector_deep_dive(mart_df, Selection(**filters)).drop("year")
        )

    assert collect_totals() == [("Glass", 1), ("Power", 2)]
    assert collect_totals(countries=["DE"]) == [("Power", 1)]
    assert collect_totals(sectors=["Glass"]) == [("Glass", 1)]
    assert collect_totals(years=(2021, 2022)) == []


def test_dashboard_parameters_are_safe_from_sql_injection(spark, folders):
    timeline_df = dashboard.country_timeline(spark, folders["awkward"], "DE")
    assert set(collect_sorted_rows(timeline_df, "country_code")) == {("DE",)}
    assert dashboard.analyst_sql(
        spark, folders["awkward"], "x' OR '{1}' = '{1}"
    ).isEmpty()


def test_sector_rollup_and_per_capita_accept_custom_columns(spark):
    df = create_df(
        spark,
        "sector string, year int, cost double, staff int",
        [
            ("a", 2020, 6.0, 3),
            ("a", 2020, float("nan"), 0),
            ("b", 2020, None, 1),
            (None, 2020, 1.0, None),
        ],
    )
    assert collect_sorted_rows(enrich.sector_rollup(df, "cost")) == [
        ("a", 2020, 6.0),
        ("b", 2020, 0.0),
    ]
    per_capita_df = enrich.add_per_capita(df, "cost", "staff", out="each")
    assert collect_sorted_rows(per_capita_df, "each") == [(None,)] * 3 + [(2.0,)]


def test_banked_allowances_are_used_before_purchases(spark):
    net_by_year = {2018: 10.0, 2019: -15.0, 2021: 4.0, 2022: -3.0, 2023: -2.0}
    allowances_df = create_stored_df(
        spark, ALLOWANCES, [("a", year, net, 0.0) for year, net in net_by_year.items()]
    )
    balances = collect_sorted_rows(
        compliance.allowance_bank(allowances_df), "year", "bank_tonnes", "bought_tonnes"
    )
    assert [row[1:] for row in balances] == [(10, 0), (0, 5), (4, 0), (1, 0), (0, 1)]


def test_freshness_status_changes_one_second_after_each_threshold(spark):
    ages = {"a": (7, 0), "b": (7, 1), "c": (30, 0), "d": (30, 1), "e": (-1, 0)}
    load_times = {
        name: NOW - timedelta(days, seconds) for name, (days, seconds) in ages.items()
    }
    sources = {
        name: create_df(spark, "_loaded_at timestamp", [(loaded_at,)])
        for name, loaded_at in load_times.items()
    }
    actual = collect_sorted_rows(
        audits.source_freshness(sources, NOW), "table_name", "status"
    )
    assert [status for _, status in actual] == ["pass", "warn", "warn", "error", "pass"]


def test_each_data_test_type_detects_violations(spark):
    rows = [
        ("a", -1),
        ("a", 0),
        ("z", 10),
        ("z", 11),
        ("z", None),
        (None, 1),
        (None, 1),
    ]
    relations = {
        "child": create_df(spark, "id string, amount double", rows),
        "parent": create_df(spark, "id string", [("a",)]),
    }
    expected = {
        data_tests.not_null("child", "id"): 2,
        data_tests.not_null("parent", "id"): 0,
        data_tests.unique("child", "id"): 2,
        data_tests.accepted_values("child", "id", ["a"]): 1,
        data_tests.between("child", "amount", 0, 10): 2,
        data_tests.non_negative("child", "amount"): 1,
        data_tests.no_orphans("child", "id", "parent"): 5,
    }
    results_df = data_tests.run_tests(list(expected), relations)
    assert collect_sorted_rows(results_df) == sorted(
        (test.relation, test.column, test.name, count, count == 0)
        for test, count in expected.items()
    )
    assert {test: test.offenders(relations).count() for test in expected} == expected
    with pytest.raises(DataTestsFailed, match=r"child.id.no_orphans \(5\)"):
        data_tests.require_passed(results_df)
    data_tests.require_passed(results_df.filter("passed"))


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_failing_rows_match_data_test_failure_counts(spark, folders, tables):
    failing_rows = collect_sorted_rows(
        models.data_test_offenders(spark, folders[tables])
    )
    results = collect_sorted_rows(
        run_sql(folders[tables], load_expected_sql("data_test_results"))
    )
    failure_counts = {result[:3]: result[3] for result in results if result[3]}
    assert Counter(row[:3] for row in set(failing_rows)) == failure_counts
    for _, column, _, value, row_json in failing_rows:
        json_value = json.loads(row_json)[column]
        assert json_value == type(json_value)(value)


def test_year_range_allows_one_year_after_reference_date(spark):
    emissions_df = create_stored_df(
        spark, EMISSIONS, [("a", year, "x", 0.0, None) for year in (2011, 2012)]
    )
    violations_df = data_tests.emission_range_violations(
        emissions_df, date(2010, 12, 31)
    )
    assert collect_sorted_rows(violations_df, "year", "test_name") == [
        (2012, "year_range")
    ]
