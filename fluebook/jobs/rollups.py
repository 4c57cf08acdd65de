"""Update marts incrementally from the change log, using partial aggregates per installation bucket.

Each batch recomputes the affected installation-year totals, re-aggregates their buckets, and merges
the partial aggregates of all buckets into the marts. Nothing is ever subtracted, so rounding errors
do not accumulate and a correction fully replaces the old value.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from fluebook.operators.combining import union_by_name
from fluebook.operators.series import TOTAL
from fluebook.plans import changes as log
from fluebook.plans import marts
from fluebook.session import run_in_parallel
from fluebook.sources.buckets import BUCKET, BatchScope, bucketed_table, with_bucket
from fluebook.sources.upserts import UpsertTable
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import (
    ALLOWANCES,
    COMPLIANCE_MART,
    COUNTRY_MART,
    EMISSIONS,
    INSTALLATION_YEAR_KEY,
    INSTALLATIONS,
    SECTOR_MART,
    TOP_EMITTER_MART,
    Table,
)

# DataFrames for a set of buckets: ``annual`` totals with their dimensions, the ``installations``,
# and the allowances ``granted`` per country and year.
Inputs = Mapping[str, DataFrame]
# Stored with each annual total, so a batch does not have to join all totals to all allowances.
_ALLOWANCE_ROWS = "allowance_rows"
_AMOUNTS = ("allocated_tonnes", "surrendered_tonnes")


@dataclass(frozen=True)
class Rollup:
    """Two-phase aggregation for ``mart``. Partial aggregates use the ``like`` schema plus a bucket."""

    mart: Table
    like: Table
    summarise: Callable[[Inputs], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _make_bucket_merger(
    template: Table, finish: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable:
    """Return a function that sums across buckets by ``template.key``, then applies ``finish``."""
    measures = [name for name in template.columns if name not in template.key]
    return lambda df: finish(
        df.groupBy(*template.key).agg(*(F.sum(m).alias(m) for m in measures))
    )


def _make_totals_aggregator(*dimensions: str) -> Callable[[Inputs], DataFrame]:
    return lambda inputs: marts.totals_by(inputs["annual"], BUCKET, *dimensions)


def _granted(allowances: DataFrame, register: DataFrame) -> DataFrame:
    """Sum allowances by bucket, country and year. Emissions changes do not affect these totals."""
    grouped = marts.join_installations(allowances, register).groupBy(
        BUCKET, *COMPLIANCE_MART.key
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _AMOUNTS))


def _aggregate_compliance(inputs: Inputs) -> DataFrame:
    matched = inputs["annual"].filter(col(_ALLOWANCE_ROWS) > 0)
    verified = coalesce(F.sum(col(TOTAL) * col(_ALLOWANCE_ROWS)), lit(0.0))
    grouped = union_by_name([inputs["granted"], matched]).groupBy(
        BUCKET, *COMPLIANCE_MART.key
    )
    amounts = (F.sum(name).alias(name) for name in _AMOUNTS)
    totals = grouped.agg(*amounts, verified.alias("verified_tonnes"))
    return totals.withColumn(
        "compliance_gap_tonnes", expr("allocated_tonnes - verified_tonnes")
    )


def countries(lookup: DataFrame) -> Rollup:
    """Return the rollup for the country mart, with names and populations from ``lookup``."""
    names = (*COUNTRY_MART.key, TOTAL, "installation_count")
    template = replace(
        COUNTRY_MART, columns={name: COUNTRY_MART.columns[name] for name in names}
    )
    merge_and_enrich = _make_bucket_merger(
        template, lambda df: marts.enrich_country_totals(df, lookup)
    )
    return Rollup(
        COUNTRY_MART,
        template,
        _make_totals_aggregator("country_code"),
        merge_and_enrich,
    )


SECTORS = Rollup(
    SECTOR_MART,
    SECTOR_MART,
    _make_totals_aggregator("sector", "country_code"),
    _make_bucket_merger(SECTOR_MART),
)
TOP_EMITTERS = Rollup(
    TOP_EMITTER_MART,
    TOP_EMITTER_MART,
    lambda inputs: marts.top_emitters(
        inputs["annual"], inputs["installations"], within=[BUCKET]
    ),
    lambda candidates: marts.rank_emitters(candidates.drop("rank_in_year")),
)
COMPLIANCE = Rollup(
    COMPLIANCE_MART,
    COMPLIANCE_MART,
    _aggregate_compliance,
    _make_bucket_merger(COMPLIANCE_MART),
)


class RollupState:
    """Bucketed state tables, all prefixed with ``name``, used to maintain a set of marts."""

    def __init__(
        self, warehouse: Warehouse, name: str, rollups: Sequence[Rollup]
    ) -> None:
        def make_table(suffix: str, template: Table, *columns: str) -> Table:
            schema = {
                column: template.columns[column]
                for column in columns or template.columns
            }
            return bucketed_table(
                "state", f"{name}_{suffix}", schema, template.key, template.nullable
            )

        self.warehouse, self.name = warehouse, name
        self.versions = UpsertTable(
            make_table("versions", log.EMISSION_VERSIONS), log.deciding_versions
        )
        dimensions = ("country_code", "sector")
        self._annual = make_table(
            "annual", TOP_EMITTER_MART, *INSTALLATION_YEAR_KEY, *dimensions, TOTAL
        )
        self._copies = {
            "installations": make_table(
                "register", INSTALLATIONS, "installation_id", "name", *dimensions
            )
        }
        self._granted = None
        if COMPLIANCE in rollups:
            self._copies["allowances"] = make_table(
                "allowances", ALLOWANCES, *INSTALLATION_YEAR_KEY
            )
            self._granted = make_table(
                "granted", COMPLIANCE_MART, *COMPLIANCE_MART.key, *_AMOUNTS
            )
            annual_schema = {**self._annual.columns, _ALLOWANCE_ROWS: "bigint"}
            self._annual = replace(self._annual, columns=annual_schema)
        self._summaries = {r: make_table(f"for_{r.mart.name}", r.like) for r in rollups}

    def stage_start(self, raw: Inputs) -> list[StagedWrite]:
        """Stage the initial state and marts from the raw tables, before any changes are applied."""

        def stage(table: Table, df: DataFrame) -> StagedWrite:
            return self.warehouse.stage(table, with_bucket(self.warehouse, df))

        def stage_totals() -> list[StagedWrite]:
            tables = {"annual": self._annual, **self._copies}
            dfs = {**raw, "annual": self._annual_of(raw)}
            tasks = [partial(stage, table, dfs[name]) for name, table in tables.items()]
            if self._granted:
                allowances = with_bucket(self.warehouse, raw[ALLOWANCES.name])
                allowance_totals = _granted(allowances, raw[INSTALLATIONS.name])
                tables["granted"] = self._granted
                tasks.append(
                    partial(self.warehouse.stage, self._granted, allowance_totals)
                )
            staged_writes = run_in_parallel(self.warehouse.spark, *tasks)
            inputs = {
                name: staged.rows
                for name, staged in zip(tables, staged_writes, strict=True)
            }
            return staged_writes + self._stage_marts(inputs, None)

        stage_versions = partial(
            stage, self.versions.table, log.versions_from_emissions(raw[EMISSIONS.name])
        )
        versions_write, totals_writes = run_in_parallel(
            self.warehouse.spark, stage_versions, stage_totals
        )
        return [versions_write, *totals_writes]

    def stage_changes(self, changes: DataFrame) -> list[StagedWrite]:
        """Stage a change batch. The first write holds the batch's latest version of each report."""
        warehouse = self.warehouse
        versions = log.versions_from_changes(changes)
        if self._granted and not warehouse.has(self._granted):
            raise RuntimeError(
                f"the state {self.name} lacks the allowance totals; start it again"
            )
        staged_writes = self.versions.stage(warehouse, with_bucket(warehouse, versions))
        scope = BatchScope(warehouse, INSTALLATION_YEAR_KEY, staged_writes[0])
        if not (buckets := scope.buckets):
            return staged_writes
        all_versions = scope.read(self.versions.table).unionByName(
            staged_writes[0].rows
        )
        current = log.deciding_versions(all_versions).filter(
            "verified_tonnes IS NOT NULL"
        )
        lookups = {name: scope.read(table) for name, table in self._copies.items()}
        annual = scope.stage(
            self._annual, self._annual_of({**lookups, EMISSIONS.name: current})
        )
        static_tables = {
            "installations": self._copies["installations"],
            "granted": self._granted,
        }
        inputs = {
            name: warehouse.read(table, buckets)
            for name, table in static_tables.items()
            if table
        }
        return [
            *staged_writes,
            annual,
            *self._stage_marts({**inputs, "annual": annual.rows}, buckets),
        ]

    def _annual_of(self, raw: Inputs) -> DataFrame:
        totals = marts.installation_totals(raw[EMISSIONS.name])
        if self._granted:
            grouped = raw[ALLOWANCES.name].groupBy(*INSTALLATION_YEAR_KEY)
            counts = grouped.agg(count("*").alias(_ALLOWANCE_ROWS))
            totals = totals.join(counts, INSTALLATION_YEAR_KEY, "left")
        return marts.join_installations(totals, raw[INSTALLATIONS.name])

    def _stage_marts(
        self, inputs: Inputs, buckets: Collection[int] | None
    ) -> list[StagedWrite]:
        warehouse = self.warehouse

        def stage(rollup: Rollup, table: Table) -> list[StagedWrite]:
            updated = warehouse.stage(table, rollup.summarise(inputs), buckets)
            unchanged = (
                ()
                if buckets is None
                else set(warehouse.partitions(table)) - set(buckets)
            )
            partial_aggs = updated.rows.unionByName(warehouse.read(table, unchanged))
            return [updated, warehouse.stage(rollup.mart, rollup.finish(partial_aggs))]

        tasks = (partial(stage, *item) for item in self._summaries.items())
        return [
            staged
            for writes in run_in_parallel(warehouse.spark, *tasks)
            for staged in writes
        ]
