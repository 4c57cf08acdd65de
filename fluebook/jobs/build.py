"""Build views, history, marts, forecasts and anomalies from the raw tables, and run data tests."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from fluebook.functions.instants import to_utc, timestamp_literal
from fluebook.jobs.history import to_extract, stage_history
from fluebook.jobs.load import stage_checked
from fluebook.operators.combining import union_by_name, union_with_label
from fluebook.plans import marts, staging
from fluebook.plans.data_tests import require_passed, run_tests, warehouse_tests
from fluebook.plans.outlook import Outlook
from fluebook.session import run_in_parallel
from fluebook.sources.scratch import materialize
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import (
    ANOMALY_MART,
    COUNTRY_MART,
    DATA_TEST_RESULTS,
    FORECAST_MART,
    INSTALLATION_FORECAST_MART,
    INSTALLATION_HISTORY,
    MARTS,
    MODEL_INPUTS,
    WAREHOUSE_TABLES,
    Table,
)

logger = logging.getLogger(__name__)

# The ``_source_file`` value for forecast rows.
FORECAST_SOURCE = "forecast_task"


def register_catalog_views(warehouse: Warehouse) -> dict[str, str]:
    """Register the published tables and staging views in the catalog for SQL access.

    Raw tables may also be bound to external files. Views that depend on a missing table are
    skipped. Returns the fully qualified name of each raw table and view.
    """
    catalog = warehouse.catalog
    warehouse.expose(*WAREHOUSE_TABLES)
    full_names = {
        table.name: catalog.name_of(table)
        for table in MODEL_INPUTS
        if catalog.knows(table)
    }
    for name, statement in staging.MODELS.items():
        if staging.get_model_dependencies(name) <= full_names.keys():
            full_names[name] = catalog.bind_view(
                "staging", name, statement.format(**full_names)
            )
    return full_names


def read_model_inputs(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the raw tables and staging views through the catalog."""
    full_names = register_catalog_views(warehouse)
    if missing := [
        table.name for table in MODEL_INPUTS if table.name not in full_names
    ]:
        raise LookupError(
            f"{warehouse.folder.path} has no {', '.join(missing)}; load them first"
        )
    return {
        name: warehouse.spark.table(full_name) for name, full_name in full_names.items()
    }


def build_models(
    warehouse: Warehouse,
    run_at: datetime,
    strict: bool = False,
    outlook: Outlook | None = None,
) -> DataFrame:
    """Rebuild the four marts, update the history, run the data tests and return their results.

    The marts are staged, tested and then published atomically, along with the forecast and
    anomalies if ``outlook`` is given. With ``strict``, a failed test raises ``DataTestsFailed``;
    only the test results are stored and the published marts are left unchanged.
    """
    relations = read_model_inputs(warehouse)
    spark = warehouse.spark
    tests = warehouse_tests(to_utc(run_at).date())

    def run_tests_on(targets: Mapping[str, DataFrame]) -> pa.Table:
        return run_tests(
            [test for test in tests if test.relation in targets], targets
        ).toArrow()

    def stage_and_test_marts() -> tuple[list[StagedWrite], pa.Table]:
        staged_writes = stage_marts(warehouse, relations)
        mart_dfs = {write.table.name: write.rows for write in staged_writes}
        country_df = mart_dfs[COUNTRY_MART.name]
        test_results, staged_outlook = run_in_parallel(
            spark,
            lambda: run_tests_on(mart_dfs),
            lambda: (
                stage_outlook(warehouse, country_df, run_at, outlook) if outlook else []
            ),
        )
        return [*staged_writes, *(write for write, _ in staged_outlook)], test_results

    (staged_writes, mart_results), history_writes, input_results = run_in_parallel(
        spark,
        stage_and_test_marts,
        lambda: stage_history(
            warehouse, to_extract(relations["installations"], run_at)
        ),
        lambda: run_tests_on(relations),
    )
    # There is only one row per test, so a single partition is enough.
    test_results = spark.createDataFrame(
        pa.concat_tables([input_results, mart_results])
    ).coalesce(1)
    results_df = warehouse.replace(
        DATA_TEST_RESULTS,
        test_results.withColumn("tested_at", timestamp_literal(run_at)),
    )
    if strict:
        require_passed(results_df)
    warehouse.publish(*staged_writes, *history_writes)
    return results_df


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` of each relation a build publishes, read through the catalog."""
    relations = [(name, "staging", "view") for name in staging.MODELS]
    relations += [
        (table.name, table.layer, "table") for table in (INSTALLATION_HISTORY, *MARTS)
    ]
    return union_by_name(
        warehouse.spark.table(f"{warehouse.catalog.namespace(layer)}.{name}").agg(
            lit(name).alias("relation"),
            lit(layer).alias("layer"),
            lit(kind).alias("kind"),
            count("*").alias("row_count"),
        )
        for name, layer, kind in relations
    )


def publish_outlook(
    warehouse: Warehouse, run_at: datetime, outlook: Outlook = Outlook()
) -> dict[str, int]:
    """Atomically rebuild the forecast and anomalies from the country mart; return row counts."""
    staged = stage_outlook(warehouse, warehouse.read(COUNTRY_MART), run_at, outlook)
    warehouse.publish(*(write for write, _ in staged))
    return {write.table.name: row_count for write, row_count in staged}


def stage_outlook(
    warehouse: Warehouse,
    history: DataFrame,
    run_at: datetime,
    outlook: Outlook = Outlook(),
) -> list[tuple[StagedWrite, int]]:
    """Stage and validate the country forecast and anomalies; return each write and row count."""
    anomalies_df = outlook.anomalies(history).withColumn(
        "_generated_at", timestamp_literal(run_at)
    )
    return run_in_parallel(
        warehouse.spark,
        partial(stage_forecast, warehouse, FORECAST_MART, history, run_at, outlook),
        partial(stage_checked, warehouse, ANOMALY_MART, anomalies_df),
    )


def stage_forecast(
    warehouse: Warehouse,
    table: Table,
    history: DataFrame,
    run_at: datetime,
    outlook: Outlook,
) -> tuple[StagedWrite, int]:
    """Stage and validate a forecast with audit columns. Warn about series too short to forecast."""
    audit_columns = {
        "_generated_at": timestamp_literal(run_at),
        "_source_file": lit(FORECAST_SOURCE),
    }
    staged, skipped_count = run_in_parallel(
        warehouse.spark,
        partial(
            stage_checked,
            warehouse,
            table,
            outlook.forecast(history).withColumns(audit_columns),
        ),
        outlook.series(history).filter("skipped").count,
    )
    if skipped_count:
        message = "%s skips %d series with fewer than %d years of history"
        logger.warning(message, table.name, skipped_count, outlook.min_history)
    return staged


def publish_forecasts(
    warehouse: Warehouse,
    emissions: DataFrame,
    installations: DataFrame,
    run_at: datetime,
    outlook: Outlook = Outlook(),
) -> DataFrame:
    """Atomically replace the country and installation forecasts, and return series coverage."""
    installation_totals = materialize(marts.installation_totals(emissions))
    country_totals = marts.totals_by(
        marts.join_installations(installation_totals, installations), "country_code"
    )
    levels = {
        "country": (FORECAST_MART, materialize(country_totals)),
        "installation": (INSTALLATION_FORECAST_MART, installation_totals),
    }

    def stage_level(table: Table, history: DataFrame) -> tuple[StagedWrite, DataFrame]:
        level_outlook = replace(outlook, key=table.key[0])
        staged_write, _ = stage_forecast(
            warehouse, table, history, run_at, level_outlook
        )
        return staged_write, level_outlook.coverage(history, staged_write.rows)

    staged = run_in_parallel(
        warehouse.spark, *(partial(stage_level, *level) for level in levels.values())
    )
    staged_writes, coverage_dfs = zip(*staged, strict=True)
    warehouse.publish(*staged_writes)
    return union_with_label(
        "series_level", dict(zip(levels, coverage_dfs, strict=True))
    )


def stage_marts(
    warehouse: Warehouse, raw: Mapping[str, DataFrame]
) -> list[StagedWrite]:
    """Rebuild the four marts from the raw tables and stage them."""
    annual_totals = materialize(
        marts.registered_totals(raw["emissions"], raw["installations"])
    )
    mart_dfs = marts.build_marts(
        annual_totals, raw["installations"], raw["allowances"], raw["country_codes"]
    )
    write_tasks = (
        partial(warehouse.stage, table, mart_dfs[table.name]) for table in MARTS
    )
    return run_in_parallel(warehouse.spark, *write_tasks)
