"""End-to-end tests of the warehouse through its CLI and job entry points."""

from pathlib import Path

import pytest

from fluebook import cli, tables
from fluebook.errors import ConstraintViolation, DataTestsFailed
from fluebook.jobs import build, dashboard, refresh
from fluebook.plans.outlook import Outlook
from fluebook.plans.reports import Selection, top_emitters_for_year
from fluebook.sources.dataset import Dataset
from fluebook.sources.warehouse import Warehouse
from tests.helpers import (
    EARLIER,
    NOW,
    assert_tables_equal,
    with_failing_column,
    feed,
    create_df,
    collect_sorted_rows,
)

YEARS = range(2015, 2020)
INPUT_FILES = {
    "country_codes.csv": "country_code,country_name,population\nDE,Germany,10\n",
    "installations.csv": (
        "name,installation_id,country_code,sector,latitude,longitude\nPlant,EU000001,DE,Power,,\n"
    ),
    "emissions.csv": "installation_id,year,activity_type,verified_tonnes,reporting_date\n"
    + "".join(
        f"EU000001,{year},kiln,{100 + 10 * n},NA\n" for n, year in enumerate(YEARS)
    ),
    "allowances.csv": (
        "installation_id,year,allocated_tonnes,surrendered_tonnes\nEU000001,2019,150,1"
    ),
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a directory with input CSVs and a warehouse built from them by a strict refresh."""
    base_dir = tmp_path_factory.mktemp("site")
    for name, text in INPUT_FILES.items():
        (base_dir / name).write_text(text)
    assert (
        command(spark, base_dir, "refresh", "--input", str(base_dir), "--strict") == 0
    )
    return base_dir


def command(spark, base_dir: Path, name: str, *arguments: str) -> int:
    common_args = [
        "--warehouse",
        str(base_dir / "warehouse"),
        "--run-at",
        NOW.isoformat(),
    ]
    return cli.main([name, *common_args, *arguments], spark)


def test_refresh_registers_every_layer_in_catalog(spark, site):
    assert collect_sorted_rows(spark.table("mart.mart_compliance_gap")) == [
        ("DE", 2019, 150, 1, 140, 10)
    ]
    forecast = collect_sorted_rows(
        spark.table("mart.mart_emissions_forecast"), "year", "forecast_tonnes"
    )
    assert forecast[0] == (2020, pytest.approx(150))
    snapshot_df = spark.table("staging.snap_installations")
    assert collect_sorted_rows(snapshot_df, "valid_from", "valid_to") == [(NOW, None)]
    assert (
        collect_sorted_rows(spark.table("staging.data_test_results"), "passed")
        == [(True,)] * 36
    )
    assert set(collect_sorted_rows(spark.table("raw.emissions"), "_source_file")) == {
        ("emissions.csv",)
    }
    assert spark.catalog.getTable("staging.int_emissions_joined").tableType == "VIEW"


def test_repeated_refresh_preserves_control_totals_and_row_counts(spark, site):
    warehouse = Warehouse(spark, str(site / "warehouse"))
    totals = refresh.compute_control_totals(warehouse)
    row_counts = build.count_model_rows(warehouse).toArrow()
    assert (
        command(
            spark, site, "refresh", "--input", str(site), "--live", f"{site}/absent"
        )
        == 0
    )
    assert_tables_equal(refresh.compute_control_totals(warehouse), totals)
    assert_tables_equal(build.count_model_rows(warehouse), row_counts)


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (
            [
                "sql",
                "SELECT sum(verified_tonnes) FROM raw.emissions WHERE year > ?",
                "2017",
            ],
            "270",
        ),
        (
            [
                "sql",
                "SELECT count(*) n FROM raw.installations WHERE name = ?",
                "' OR ''='",
            ],
            "  0|",
        ),
        (["build", "--strict"], "failures"),
        (["test"], "all 36 data tests passed"),
        (["test", "--offenders", "stg_emissions.year.year_range"], "emission_id"),
        (["outlook"], "'mart_emissions_forecast': 5"),
        (["freshness"], "pass"),
        (["rejects"], "payload"),
        (["backfill", "--input", "{site}", "2019"], "2019 now has 1 rows"),
        (["export", "{site}/out"], "/out"),
        (
            ["report", "--years", "2016", "2017", "--page", "overview_kpis"],
            "|       2017|",
        ),
        (
            ["report", "--top-year", "2015", "--country", "DE", "--sector", "Power"],
            "EU000001",
        ),
        (["report", "--country", "FR", "--page", "compliance_slice"], "no row matches"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_cli_commands_print_expected_output(spark, site, capsys, arguments, printed):
    assert (
        command(spark, site, *(argument.format(site=site) for argument in arguments))
        == 0
    )
    assert printed in capsys.readouterr().out


def test_empty_warehouse_reports_missing_data(spark, tmp_path, caplog, folders):
    assert command(spark, tmp_path, "report") == 0
    assert "holds no data" in caplog.text
    with pytest.raises(LookupError, match="load them first"):
        command(spark, tmp_path, "update", "--input", folders["awkward"])


def test_report_reads_only_marts(spark, site):
    warehouse = Warehouse(spark, str(site / "warehouse"))
    for page_df in dashboard.query_pages(warehouse, Selection(years=None)).values():
        assert page_df.count() and all(
            "/mart/" in file for file in page_df.inputFiles()
        )
    with pytest.raises(ValueError, match="only the 100 largest"):
        top_emitters_for_year(warehouse.read(tables.TOP_EMITTER_MART), count=101)


def test_streaming_output_is_queryable_without_raw_tables(
    spark, folders, tmp_path, capsys
):
    prefix = "--namespace-prefix=streamed_"
    assert (
        command(spark, tmp_path, "stream", "rejects", "--input", folders["awkward"])
        == 0
    )
    query = "SELECT sum(rejected_count) FROM streamed_mart.mart_weekly_rejects"
    assert command(spark, tmp_path, "sql", prefix, query) == 0
    assert " 160|" in capsys.readouterr().out
    with pytest.raises(LookupError, match="load them first"):
        command(spark, tmp_path, "build", prefix)


def test_failed_data_test_returns_exit_code_one(spark, site, caplog):
    assert command(spark, site, "test", "--run-at", "2010-01-01") == 1
    assert "stg_emissions.year.year_range (5)" in caplog.text


def test_strict_refresh_alerts_and_publishes_no_marts_on_data_test_failure(
    spark, warehouse
):
    feeds = {name: feed(spark, name, []) for name in tables.SOURCE_TABLES}
    feeds["emissions"] = feed(
        spark, "emissions", [("EU000009", "2020", "kiln", "1", None)]
    )
    feeds["country_codes"] = tables.COUNTRY_CODES.empty(spark)
    alerts = []
    with pytest.raises(DataTestsFailed, match="no_orphans") as exc_info:
        refresh.refresh(
            warehouse, feeds, NOW, strict=True, alert=lambda *args: alerts.append(args)
        )
    assert alerts == [("refresh", exc_info.value)]
    assert warehouse.read(tables.DATA_TEST_RESULTS).filter("NOT passed").count() == 1
    assert not any(map(warehouse.has, (*tables.MARTS, tables.FORECAST_MART)))


def test_failed_refresh_resumes_from_persisted_state(
    spark, warehouse, folders, tmp_path
):
    feeds = Dataset(spark, folders["awkward"]).feeds()
    reference_warehouse = Warehouse(spark, str(tmp_path / "calm"))
    for target, run_at in (
        (reference_warehouse, EARLIER),
        (reference_warehouse, NOW),
        (warehouse, EARLIER),
    ):
        refresh.refresh(target, feeds, run_at, raw_only=True)

    class FailingWarehouse(Warehouse):
        def stage(self, table, df, partitions=None):
            df = (
                with_failing_column(df, "verified_tonnes")
                if table is tables.EMISSIONS
                else df
            )
            return super().stage(table, df, partitions)

    with pytest.raises(Exception, match="made-up task failure"):
        refresh.refresh(
            FailingWarehouse(spark, warehouse.folder.path), feeds, NOW, raw_only=True
        )
    raw_tables = tables.SOURCE_TABLES.values()
    load_times = [
        set(collect_sorted_rows(warehouse.read(table), "_loaded_at"))
        for table in raw_tables
    ]
    assert load_times == [{(NOW,)}, {(EARLIER,)}, {(EARLIER,)}]

    assert list(refresh.resume_refresh(warehouse, feeds)) == ["emissions", "allowances"]
    for table in raw_tables:
        assert_tables_equal(warehouse.read(table), reference_warehouse.read(table))
    rejected_df = warehouse.read(tables.REJECTED_ROWS)
    assert_tables_equal(
        rejected_df.drop("id"),
        reference_warehouse.read(tables.REJECTED_ROWS).drop("id"),
    )
    assert len(set(collect_sorted_rows(rejected_df, "id"))) == rejected_df.count()
    assert refresh.resume_refresh(warehouse, feeds) == {}


def test_forecast_and_anomalies_are_published_atomically(spark, warehouse, caplog):
    def publish_history(years):
        totals = [(year, 10.0 + n**3) for n, year in enumerate(years)]
        rows = [("DE", None, None, *total, 1, None, None) for total in totals]
        warehouse.replace(
            tables.COUNTRY_MART, create_df(spark, tables.COUNTRY_MART.ddl, rows)
        )

    publish_history(YEARS[:3])
    assert build.publish_outlook(warehouse, EARLIER)["mart_emissions_forecast"] == 0
    assert "skips 1 series with fewer than 4 years" in caplog.text
    publish_history(YEARS)
    row_counts = build.publish_outlook(
        warehouse, EARLIER, Outlook(horizon=2, threshold=0)
    )
    assert row_counts == {"mart_emissions_forecast": 2, "mart_emissions_anomalies": 2}
    publish_history([*YEARS, YEARS[-1]])
    with pytest.raises(ConstraintViolation, match="mart_emissions_anomalies"):
        build.publish_outlook(warehouse, NOW, Outlook(threshold=0))
    for table in (tables.FORECAST_MART, tables.ANOMALY_MART):
        assert (
            collect_sorted_rows(warehouse.read(table), "_generated_at")
            == [(EARLIER,)] * 2
        )
