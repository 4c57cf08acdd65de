"""Model queries over the stored tables: staging models, marts, data tests and audits."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fluebook.functions.instants import timestamp_literal
from fluebook.jobs import build, changes, refresh
from fluebook.operators.combining import union_by_name
from fluebook.plans import audits, data_tests, marts, staging
from fluebook.queries import RUN_AT, RUN_DATE
from fluebook.session import run_in_parallel
from fluebook.sources.dataset import Dataset
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import Warehouse
from fluebook.tables import (
    COMPLIANCE_MART,
    COUNTRY_MART,
    EMISSIONS,
    MARTS,
    MODEL_INPUTS,
    FORECAST_AND_ANOMALY_MARTS,
    REPORT_KEY,
    SECTOR_MART,
    SOURCE_TABLES,
    TOP_EMITTER_MART,
)


def annual_totals(data: Dataset) -> DataFrame:
    """Return totals per registered installation and year, the input to most queries."""
    return marts.registered_totals(data["emissions"], data["installations"])


def country_totals(data: Dataset) -> DataFrame:
    """Return total tonnes and installation counts per country and year."""
    return marts.totals_by(annual_totals(data), "country_code")


def stg_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installation register with its staging column names."""
    return staging.build_staging_model("stg_installations", Dataset(spark, data_dir))


def stg_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored emission row with its surrogate key."""
    return staging.build_staging_model("stg_emissions", Dataset(spark, data_dir))


def stg_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored allowance row with its surrogate key."""
    return staging.build_staging_model("stg_allowances", Dataset(spark, data_dir))


def emissions_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emissions of registered installations with key, installation and country columns."""
    return staging.emissions_joined(Dataset(spark, data_dir))


def allowances_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowances of registered installations with key, labels and net position."""
    return staging.build_staging_model("int_allowances_net", Dataset(spark, data_dir))


def country_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country mart and return it."""
    data = Dataset(spark, data_dir)
    mart = marts.country_emissions(annual_totals(data), data["country_codes"])
    return Warehouse.temporary(spark).replace(COUNTRY_MART, mart)


def sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sector mart and return it."""
    mart = marts.sector_trends(annual_totals(Dataset(spark, data_dir)))
    return Warehouse.temporary(spark).replace(SECTOR_MART, mart)


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of each year's 100 largest emitters and return it."""
    data = Dataset(spark, data_dir)
    mart = marts.top_emitters(annual_totals(data), data["installations"])
    return Warehouse.temporary(spark).replace(TOP_EMITTER_MART, mart)


def compliance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the compliance mart and return it."""
    data = Dataset(spark, data_dir)
    totals = marts.installation_totals(data["emissions"])
    mart = marts.compliance_gap(data["allowances"], totals, data["installations"])
    return Warehouse.temporary(spark).replace(COMPLIANCE_MART, mart)


def incremental_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country mart, update it incrementally from the change log and return it."""
    data = Dataset(spark, data_dir)
    mart = changes.IncrementalMart.of_countries(
        Warehouse.temporary(spark),
        data["emissions"],
        data["installations"],
        data["country_codes"],
    )
    mart.start()
    return mart.apply(data["emission_changes"])


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log in two runs and return row counts and tonnes per run, table and year."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    stage_actions = (
        partial(warehouse.stage, table, data[table.name]) for table in MODEL_INPUTS
    )
    warehouse.publish(*run_in_parallel(spark, *stage_actions))
    changes.init_incremental_refresh(warehouse, RUN_AT)

    before_cutoff = col("captured_at") < timestamp_literal(RUN_AT)
    totals = []
    for run_no, predicate in enumerate([before_cutoff, ~before_cutoff], 1):
        changes.refresh_from_changes(
            warehouse, data["emission_changes"].filter(predicate), RUN_AT
        )
        by_year = refresh.compute_control_totals(
            warehouse, (EMISSIONS, *MARTS, *FORECAST_AND_ANOMALY_MARTS), ["year"]
        )
        totals.append(by_year.select(lit(run_no).alias("run_no"), "*"))
    return union_by_name(totals)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all models over the stored tables and return each relation's row count."""
    data = Dataset(spark, data_dir)
    with Warehouse.temporary_with_names(spark) as warehouse:
        for table in MODEL_INPUTS:
            warehouse.catalog.bind_table(table, data.path(table.name))
        build.build_models(warehouse, RUN_AT)
        return build.count_model_rows(warehouse)


def data_test_suite(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run all 36 data tests and return the result of each."""
    tests = data_tests.warehouse_tests(as_of)
    return data_tests.run_tests(tests, _build_relations(Dataset(spark, data_dir)))


def data_test_offenders(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return every row or value that fails a data test on the staging views."""
    data = Dataset(spark, data_dir)
    tests = [
        t for t in data_tests.warehouse_tests(as_of) if t.relation in staging.MODELS
    ]
    views = {
        name: staging.build_staging_model(name, data)
        for name in {test.relation for test in tests}
    }
    return data_tests.list_failures(tests, views)


def orphan_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emission rows whose installation is not in the register."""
    data = Dataset(spark, data_dir)
    reports = data["emissions"].select(*REPORT_KEY, "verified_tonnes")
    return data_tests.find_orphans(reports, data["installations"])


def emission_range_violations(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return emission rows with out-of-range tonnes or years, once per failed test."""
    emissions = Dataset(spark, data_dir)["emissions"]
    return data_tests.emission_range_violations(emissions, as_of)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_AT
) -> DataFrame:
    """Return the freshness of each raw table."""
    data = Dataset(spark, data_dir)
    return audits.source_freshness({name: data[name] for name in SOURCE_TABLES}, as_of)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each year's raw tonnes by the marts that include them."""
    data = Dataset(spark, data_dir)
    return audits.mart_reconciliation(
        data["emissions"], data["installations"], data["allowances"]
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing years between each installation's consecutive reports."""
    data = Dataset(spark, data_dir)
    return audits.reporting_gaps(data["emissions"], data["allowances"])


def _build_relations(data: Dataset) -> dict[str, DataFrame]:
    """Return the raw tables, staging models and marts by name, without publishing them."""
    raw = {table.name: data[table.name] for table in MODEL_INPUTS}
    totals = materialize(annual_totals(data))
    mart_dfs = marts.build_marts(
        totals, raw["installations"], raw["allowances"], raw["country_codes"]
    )
    return (
        raw
        | {name: staging.build_staging_model(name, raw) for name in staging.MODELS}
        | mart_dfs
    )
