"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from statistics import median

import pytest
from pyspark.sql.functions import col, expr

from fluebook.operators import combining
from fluebook.operators.combining import touched_by, untouched_by
from fluebook.operators.dedupe import flag_duplicates, keep_latest_report
from fluebook.operators.skew import salted_join
from fluebook.plans import marts, staging
from fluebook.plans.changes import versions_from_emissions
from fluebook.plans.data_tests import find_orphans
from fluebook.plans.deliveries import report_revisions
from fluebook.queries import analysis, dashboard, feeds, models, trends
from fluebook.sources.csv_export import export_by_country
from fluebook.sources.dataset import Dataset
from fluebook.sources.scratch import materialize
from fluebook.tables import COUNTRY_CODES, EMISSIONS, INSTALLATION_YEAR_KEY
from tests.event_log import measured
from tests.helpers import assert_tables_equal

NUM_ROWS = 60_000
NUM_PARTITIONS = 32


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def execute_and_get_plan(df) -> str:
    df._jdf.queryExecution().toRdd().count()
    return get_physical_plan(df)


def measure_max_shuffle_share(df) -> float:
    """Return the largest fraction of total shuffle bytes received by one reduce partition."""
    execute_and_get_plan(df)
    stages = (
        df._jdf.queryExecution()
        .executedPlan()
        .context()
        .stageCache()
        .values()
        .iterator()
    )
    partition_bytes = []
    while stages.hasNext():
        partition_bytes += stages.next().mapStats().get().bytesByPartitionId()
    return max(partition_bytes) / sum(partition_bytes)


@pytest.fixture(scope="module")
def scaled(spark):
    """Return a session that simulates large tables: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": str(NUM_PARTITIONS),
        "maxMetadataStringLength": "1000",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="module")
def skewed(scaled):
    """Return raw tables in which one installation (the hot key) has a third of the emission rows."""
    lineage_exprs = ["timestamp_seconds(0) AS _loaded_at", "'f' AS _source_file"]
    emissions_df = scaled.range(NUM_ROWS, numPartitions=8).selectExpr(
        "format_string('EU%06d', if(id % 3 = 0, 0, id % 5000)) AS installation_id",
        "2020 AS year",
        "md5(string(id)) AS activity_type",
        "double(id) AS verified_tonnes",
        "date_from_unix_date(int(id % 999)) AS reporting_date",
        *lineage_exprs,
    )
    installations_df = scaled.range(5000).selectExpr(
        "format_string('EU%06d', id) AS installation_id",
        *(f"'x' AS {name}" for name in ("name", "country_code", "sector")),
        *(f"0D AS {name}" for name in ("latitude", "longitude")),
        *lineage_exprs,
    )
    return {
        "emissions": materialize(emissions_df),
        "installations": materialize(installations_df),
        "country_codes": COUNTRY_CODES.empty(scaled),
    }


@pytest.fixture(scope="module")
def resent(skewed):
    """Return a feed in which a third of the rows share the same report key."""
    activity = expr("if(installation_id = 'EU000000', 'flights', activity_type)")
    line_no = col("verified_tonnes").cast("bigint")
    return skewed["emissions"].withColumns(
        {"activity_type": activity, "line_no": line_no}
    )


def write_to_noop_sink(df) -> None:
    df.write.format("noop").mode("append").save()


def test_row_level_joins_distribute_hot_key_across_partitions(
    scaled, skewed, resent, tmp_path
):
    emissions_df = skewed["emissions"]
    installations_df = skewed["installations"]
    jobs = {
        "plain join": lambda: emissions_df.join(installations_df, "installation_id"),
        "joined": lambda: staging.emissions_joined(skewed),
        "orphans": lambda: find_orphans(
            emissions_df, installations_df.filter("installation_id != 'EU000000'")
        ),
        "touched": lambda: touched_by(
            versions_from_emissions(emissions_df), emissions_df, INSTALLATION_YEAR_KEY
        ),
        "revisions": lambda: report_revisions(resent),
    }
    skewed_jobs = []
    for name, job in jobs.items():
        with measured(scaled, tmp_path) as metrics:
            write_to_noop_sink(job())
        large_stages = (
            row_counts
            for row_counts in metrics.shuffled_rows.values()
            if sum(row_counts) > NUM_ROWS / 10
        )
        if any(
            max(row_counts) > 3 * sum(row_counts) / NUM_PARTITIONS
            for row_counts in large_stages
        ):
            skewed_jobs.append(name)
    assert skewed_jobs == ["plain join"]


@pytest.mark.parametrize("cut", [touched_by, untouched_by])
def test_rows_are_prefiltered_before_shuffle_when_batch_is_not_broadcast(
    scaled, tmp_path, cut
):
    with measured(scaled, tmp_path) as metrics:
        write_to_noop_sink(
            cut(scaled.range(NUM_ROWS), scaled.range(0, NUM_ROWS, 100), ["id"])
        )
    assert sum(map(sum, metrics.shuffled_rows.values())) < NUM_ROWS / 10


@pytest.mark.parametrize("cells", [1, 8, 1 << 19])
def test_saturated_key_filter_does_not_change_join_results(scaled, monkeypatch, cells):
    monkeypatch.setattr(combining, "_FILTER_CELLS", cells)
    key_exprs = ["nullif(id % 700, 7) AS a", "nullif(string(id % 2), '0') AS b"]
    df = scaled.range(2000).selectExpr("id", *key_exprs)
    batch_df = scaled.range(0, 900, 7).selectExpr(key_exprs)
    for filter_fn, how in ((touched_by, "left_semi"), (untouched_by, "left_anti")):
        expected_df = df.join(batch_df, ["a", "b"], how).select(df.columns)
        assert_tables_equal(filter_fn(df, batch_df, ["a", "b"]), expected_df)


def test_export_join_is_not_skewed(scaled, skewed, tmp_path):
    with measured(scaled, tmp_path) as metrics:
        export_by_country(
            skewed["emissions"], skewed["installations"], str(tmp_path / "export")
        )
    (join_row_counts,) = (
        row_counts
        for row_counts in metrics.shuffled_rows.values()
        if sum(row_counts) > NUM_ROWS
    )
    assert max(join_row_counts) < 3 * median(join_row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(scaled, how):
    df = scaled.range(3000).selectExpr(
        "int(nullif(if(id % 2 = 0, id % 3, id), 2)) AS key", "id"
    )
    lookup_df = scaled.range(40).selectExpr("nullif(id div 2, 1) AS key", "id AS _salt")
    salted_df = salted_join(df, lookup_df, ["key"], how, spread_by=["id"])
    assert_tables_equal(salted_df, df.join(lookup_df, "key", how))


def test_emissions_joined_matches_staging_view(scaled, folders):
    dataset = Dataset(scaled, folders["awkward"])
    assert_tables_equal(
        staging.emissions_joined(dataset),
        staging.build_staging_model("int_emissions_joined", dataset),
    )


def test_no_task_receives_all_hot_key_rows(skewed, resent):
    assert (
        measure_max_shuffle_share(skewed["emissions"].repartition("installation_id"))
        > 0.25
    )
    for df in (
        marts.registered_totals(skewed["emissions"], skewed["installations"]),
        keep_latest_report(resent),
        flag_duplicates(
            resent, col("installation_id"), "repeated", lines_per_chunk=500
        ),
        report_revisions(resent, lines_per_chunk=500),
    ):
        assert measure_max_shuffle_share(df) < 0.06


@pytest.mark.parametrize(
    "run",
    [
        feeds.clean_installations,
        feeds.csv_scan,
        feeds.validate_installations,
        models.reporting_gaps,
        trends.installation_anomalies,
        trends.forecast_backtest,
        trends.top_emitter_movement,
        trends.yoy_decomposition,
        dashboard.overview_kpis,
        analysis.allowance_bank,
        analysis.approx_installation_counts,
        analysis.emissions_as_registered,
    ],
    ids=lambda run: run.__name__,
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_broadcast(
    scaled, folders, run
):
    plan = get_physical_plan(run(scaled, folders["sample"]))
    assert not re.search(
        "Python|Cartesian|NestedLoop|SinglePartition|BroadcastExchange", plan
    )


def test_top_emitters_limit_is_applied_before_shuffle(skewed):
    ranked_df = marts.rank_emitters(marts.installation_totals(skewed["emissions"]))
    assert re.search(r"WindowGroupLimit .*100, Partial", get_physical_plan(ranked_df))


def test_report_uses_predicate_pushdown_and_column_pruning(scaled, folders):
    plan = get_physical_plan(dashboard.sector_deep_dive(scaled, folders["sample"]))
    assert "GreaterThanOrEqual(year,2013)" in plan and "In(country_code" in plan
    assert "struct<installation_id:string,year:int,verified_tonnes:double>" in plan


def test_dashboard_pushes_down_year_filters(scaled, folders):
    def find_emission_scans(df) -> list[str]:
        return re.findall(r"FileScan.*/emissions\.parquet.*", get_physical_plan(df))

    for year, pushed_filter in (
        (2015, r"EqualTo\(year,2015\)"),
        (None, r"EqualTo\(year,\d+\)"),
    ):
        top_emitters_df = dashboard.top_emitters_for_year(
            scaled, folders["sample"], year
        )
        (scan,) = find_emission_scans(top_emitters_df)
        ranks = [row.rank_in_year for row in top_emitters_df.collect()]
        assert re.search(pushed_filter, scan) and ranks == sorted(ranks) != []
    (scan,) = find_emission_scans(dashboard.compliance_slice(scaled, folders["sample"]))
    assert "GreaterThanOrEqual(year,2013)" in scan


def test_year_filter_prunes_partitions(spark, warehouse, folders):
    stored_df = warehouse.replace(
        EMISSIONS, Dataset(spark, folders["awkward"])["emissions"]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2020",
        get_physical_plan(stored_df.filter("year = 2020")),
    )


def test_column_is_parsed_once_across_validation_checks(scaled, folders):
    plan = get_physical_plan(feeds.validate_emissions(scaled, folders["sample"]))
    assert plan.count("RLIKE(verified_tonnes") == 1
