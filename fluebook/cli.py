"""The command line. Each command runs once; leave scheduling and retries to your scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fluebook.errors import DataQualityError
from fluebook.functions.instants import to_utc
from fluebook.jobs import build, changes, dashboard, merge, refresh
from fluebook.jobs.alerts import alerting
from fluebook.plans import audits, data_tests, rejects
from fluebook.plans.outlook import Outlook
from fluebook.plans.reports import Selection
from fluebook.queries.registry import discover_queries
from fluebook.session import build_session
from fluebook.sources import csv_export, csv_files
from fluebook.sources.dataset import Dataset
from fluebook.sources.jdbc import Database
from fluebook.sources.warehouse import Warehouse
from fluebook.streaming import change_log, register, reports
from fluebook.streaming.rejects import WEEKLY_REJECTS, monitor_rejects
from fluebook.streaming.runner import AVAILABLE_NOW_TRIGGER
from fluebook.tables import (
    COUNTRY_CODES,
    EMISSIONS,
    INSTALLATIONS,
    MARTS,
    REJECTED_ROWS,
    SOURCE_TABLES,
    WAREHOUSE_TABLES,
)

logger = logging.getLogger(__name__)

# The streaming jobs that need nothing but their input streams, with the tables that they read.
_STREAMS = {
    "ingest": (reports.ingest_reports, ["emission_feed"]),
    "compliance": (reports.match_compliance, ["emission_feed", "allowance_feed"]),
    "register": (register.watch_register, ["installation_extracts"]),
    "rejects": (monitor_rejects, ["rejected_rows"]),
    "lag": (change_log.monitor_lag, ["emission_changes"]),
    "sessions": (change_log.track_sessions, ["emission_changes"]),
}
_STREAMING_MARTS = (
    reports.SHORTFALLS,
    register.REGISTER_CHANGES,
    WEEKLY_REJECTS,
    change_log.CHANGE_LAG,
    change_log.CORRECTION_SESSIONS,
)
_TABLES = {table.name: table for table in WAREHOUSE_TABLES}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 if the data failed a check."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fluebook").setLevel(logging.INFO)
    if spark is None:
        spark = build_session(settings={"spark.ui.showConsoleProgress": "false"})
        spark.sparkContext.setLogLevel(options.spark_log_level)
    try:
        options.command(spark, options)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the whole warehouse from one delivery and print the size of its tables."""
    warehouse = _warehouse(spark, options)
    with alerting("reading the delivery"):
        delivery = {name: _read_feed(spark, options, name) for name in SOURCE_TABLES}
        delivery[COUNTRY_CODES.name] = _read_country_codes(spark, options)
    if options.resume:
        refresh.resume_refresh(warehouse, delivery)
    else:
        refresh.refresh(warehouse, delivery, options.run_at, options.strict)
    _write_or_show(refresh.compute_control_totals(warehouse), options)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload one year of the raw emissions from a delivery."""
    warehouse = _warehouse(spark, options)
    feed = _read_feed(spark, options, EMISSIONS.name)
    count = merge.backfill_year(warehouse, feed, options.year, options.run_at)
    print(f"{options.year} now has {count} rows")


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a batch of the change log to the raw emissions, the marts and the outlook."""
    warehouse = _warehouse(spark, options)
    batch = Dataset(spark, options.input)["emission_changes"]
    changes.refresh_from_changes(warehouse, batch, options.run_at)
    _write_or_show(refresh.compute_control_totals(warehouse), options)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the dashboard's pages from the stored marts."""
    selection = Selection(
        options.years and tuple(options.years), options.country, options.sector
    )
    warehouse = _warehouse(spark, options)
    pages = dashboard.query_pages(
        warehouse, selection, options.top_year, options.timeline_country
    )
    for page in options.page or pages:
        print(page)
        if options.output:
            pages[page].write.parquet(f"{options.output}/{page}")
        if pages[page].isEmpty():
            print("no row matches")
        elif not options.output:
            pages[page].show(options.rows, truncate=80)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild views, history and marts from the raw tables as they are; print failed tests."""
    with alerting("build"):
        results = build.build_models(
            _warehouse(spark, options), options.run_at, options.strict
        )
    _write_or_show(results.filter("NOT passed"), options)


def _outlook(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the forecast and the anomalies."""
    settings = Outlook(
        horizon=options.horizon,
        min_history=options.min_history,
        threshold=options.threshold,
        window=options.window,
    )
    print(build.publish_outlook(_warehouse(spark, options), options.run_at, settings))


def _test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data tests as a gate, or list the offenders of one."""
    warehouse = _warehouse(spark, options)
    relations = build.read_model_inputs(warehouse) | {
        mart.name: warehouse.read(mart) for mart in MARTS
    }
    tests = {
        test.label: test
        for test in data_tests.warehouse_tests(to_utc(options.run_at).date())
    }
    if options.offenders is None:
        data_tests.require_passed(data_tests.run_tests(list(tests.values()), relations))
        print(f"all {len(tests)} data tests passed")
    elif options.offenders in tests:
        _write_or_show(tests[options.offenders].offenders(relations), options)
    else:
        raise SystemExit(f"no such test; choose from {', '.join(tests)}")


def _freshness(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print how stale each raw table is."""
    warehouse = _warehouse(spark, options)
    raw = {name: warehouse.read(table) for name, table in SOURCE_TABLES.items()}
    _write_or_show(audits.source_freshness(raw, options.run_at), options)


def _rejects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the newest entries of the quarantine."""
    entries = _warehouse(spark, options).read(REJECTED_ROWS)
    _write_or_show(rejects.recent_rejects(entries, options.rows), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a SQL statement over raw.*, staging.* and mart.*."""
    warehouse = _warehouse(spark, options)
    build.register_catalog_views(warehouse)
    warehouse.expose(*_STREAMING_MARTS)
    for upserted in (reports.INGESTED_REPORTS, changes.CURRENT_EMISSIONS):
        upserted.expose(warehouse)
    _write_or_show(
        warehouse.catalog.query(options.statement, options.parameters), options
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the emission rows as one CSV folder per country."""
    warehouse = _warehouse(spark, options)
    emissions = warehouse.read(EMISSIONS)
    installations = warehouse.read(INSTALLATIONS)
    print(csv_export.export_by_country(emissions, installations, options.target))


def _push(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the rows of a table in the database named by FLUEBOOK_JDBC_URL."""
    database = Database.from_environment()
    table = _TABLES[options.table]
    if database is None:
        raise SystemExit(
            "set FLUEBOOK_JDBC_URL, FLUEBOOK_JDBC_USER and FLUEBOOK_JDBC_PASSWORD"
        )
    rows = _warehouse(spark, options).read(table)
    print(f"wrote {database.replace_rows(table, rows, options.into)} rows")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run, or resume, a streaming job over arriving Parquet files."""
    warehouse = _warehouse(spark, options)
    data = Dataset(spark, options.input)
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    if options.job == "sectors":
        raw = warehouse.read(EMISSIONS), warehouse.read(INSTALLATIONS)
        arriving = data.stream("emission_changes", options.files_per_batch)
        mart = changes.IncrementalMart.of_sectors(warehouse, *raw)
        if options.after_reload:
            mart.start()
        query = change_log.maintain_mart(arriving, mart, trigger)
    else:
        start, names = _STREAMS[options.job]
        inputs = (data.stream(name, options.files_per_batch) for name in names)
        query = start(*inputs, warehouse, trigger)
    with alerting(f"the {options.job} stream"):
        query.awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Do one of the ready-made runs over a folder of Parquet tables."""
    _write_or_show(discover_queries()[options.name](spark, options.input), options)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace_prefix)


def _read_feed(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> DataFrame:
    if options.format == "parquet":
        return Dataset(spark, options.input).feed(name)
    local = f"{options.input}/{name}*"
    live = options.live and f"{options.live}/{name}*"
    return csv_files.read_feed_with_fallback(
        spark, name, local, live, local_only=not live
    )


def _read_country_codes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "parquet":
        return Dataset(spark, options.input)[COUNTRY_CODES.name]
    path = f"{options.input}/{COUNTRY_CODES.name}*"
    return csv_files.read_csv(spark, path, list(COUNTRY_CODES.columns))


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=100, help="how many rows to print")
    output.add_argument(
        "--output", help="write the result to this new Parquet folder instead"
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse.add_argument(
        "--namespace-prefix", default="", help="put before raw, staging, mart"
    )
    warehouse.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    folder = argparse.ArgumentParser(add_help=False)
    folder.add_argument(
        "--input", required=True, help="the folder that holds the input"
    )

    delivery = argparse.ArgumentParser(add_help=False, parents=[folder])
    delivery.add_argument("--format", choices=["csv", "parquet"], default="csv")
    delivery.add_argument(
        "--live", help="a CSV folder to try before falling back on --input"
    )

    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="fail on any bad row or failed test"
    )

    parser = argparse.ArgumentParser(prog="fluebook", description=__doc__)
    parser.add_argument(
        "--spark-log-level", choices=["ERROR", "WARN", "INFO"], default="ERROR"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        about = command.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(_refresh, warehouse, delivery, strict, output).add_argument(
        "--resume",
        action="store_true",
        help="finish the last refresh instead of starting anew",
    )
    add(_backfill, warehouse, delivery).add_argument("year", type=int)
    add(_update, warehouse, folder, output)
    add(_build, warehouse, strict, output)

    report = add(_report, warehouse, output)
    report.add_argument("--page", action="append", choices=list(dashboard.PAGES))
    report.add_argument("--years", type=int, nargs=2, metavar=("FIRST", "LAST"))
    report.add_argument(
        "--country", action="append", default=[], help="may be given several times"
    )
    report.add_argument(
        "--sector", action="append", default=[], help="may be given several times"
    )
    report.add_argument(
        "--top-year", type=int, help="of the top emitters; default: the newest"
    )
    report.add_argument("--timeline-country", help="default: all")

    outlook = add(_outlook, warehouse)
    outlook.add_argument("--horizon", type=int, default=Outlook.horizon)
    outlook.add_argument("--min-history", type=int, default=Outlook.min_history)
    outlook.add_argument("--threshold", type=float, default=Outlook.threshold)
    outlook.add_argument("--window", type=int, default=Outlook.window)

    add(_test, warehouse, output).add_argument(
        "--offenders", metavar="RELATION.COLUMN.TEST"
    )
    add(_freshness, warehouse, output)
    add(_rejects, warehouse, output)

    sql = add(_sql, warehouse, output)
    sql.add_argument("statement")
    sql.add_argument(
        "parameters", nargs="*", help="a value for each ? in the statement"
    )

    add(_export, warehouse).add_argument("target")

    push = add(_push, warehouse)
    push.add_argument("table", choices=list(_TABLES))
    push.add_argument("--into", help="the table's name in the database, if it differs")

    stream = add(_stream, warehouse, folder)
    stream.add_argument("job", choices=[*_STREAMS, "sectors"])
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, stop when caught up"
    )
    stream.add_argument(
        "--after-reload",
        action="store_true",
        help="sectors: start again from the raw tables",
    )
    stream.add_argument("--files-per-batch", type=int)

    add(_run, folder, output).add_argument("name", choices=sorted(discover_queries()))
    return parser
