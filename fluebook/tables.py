"""Definitions of the warehouse tables: columns, types, keys and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

LINEAGE_COLUMNS = {"_loaded_at": "timestamp", "_source_file": "string"}
# Treat amounts within one kilogram as equal, because floating-point sums are inexact.
TONNES_TOLERANCE = 0.001


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. Columns not listed in ``nullable`` must be non-null.

    ``partition_column``, if set, names the integer column by which the table is partitioned, and
    ``sort_column`` the column by which each data file is sorted.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    partition_column: str | None = None
    sort_column: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.nullable]

    def without_lineage(self) -> "Table":
        """Return this definition without the lineage columns added at load time."""
        source_columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in LINEAGE_COLUMNS
        }
        return replace(self, columns=source_columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


INSTALLATION_YEAR_KEY = ["installation_id", "year"]
REPORT_KEY = ["installation_id", "year", "activity_type"]

INSTALLATIONS = Table(
    "raw",
    "installations",
    {
        "installation_id": "string",
        "name": "string",
        "country_code": "string",
        "sector": "string",
        "latitude": "double",
        "longitude": "double",
        **LINEAGE_COLUMNS,
    },
    key=("installation_id",),
    nullable=("latitude", "longitude"),
)

EMISSIONS = Table(
    "raw",
    "emissions",
    {
        "installation_id": "string",
        "year": "int",
        "activity_type": "string",
        "verified_tonnes": "double",
        "reporting_date": "date",
        **LINEAGE_COLUMNS,
    },
    key=tuple(REPORT_KEY),
    nullable=("reporting_date",),
    partition_column="year",
)

ALLOWANCES = Table(
    "raw",
    "allowances",
    {
        "installation_id": "string",
        "year": "int",
        "allocated_tonnes": "double",
        "surrendered_tonnes": "double",
        **LINEAGE_COLUMNS,
    },
    key=tuple(INSTALLATION_YEAR_KEY),
)

COUNTRY_CODES = Table(
    "raw",
    "country_codes",
    {"country_code": "string", "country_name": "string", "population": "bigint"},
    key=("country_code",),
)

REJECTED_ROWS = Table(
    "raw",
    "rejected_rows",
    {
        "id": "bigint",
        "source_table": "string",
        "payload": "string",
        "error": "string",
        "_loaded_at": "timestamp",
    },
    key=("id",),
)

INSTALLATION_HISTORY = Table(
    "staging",
    "snap_installations",
    {
        "installation_id": "string",
        "version_no": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "updated_at": "timestamp",
        "installation_name": "string",
        "country_code": "string",
        "sector": "string",
        "latitude": "double",
        "longitude": "double",
        "scd_id": "string",
    },
    key=("installation_id", "version_no"),
    nullable=("valid_to", "latitude", "longitude"),
)

COUNTRY_MART = Table(
    "mart",
    "mart_country_emissions",
    {
        "country_code": "string",
        "country_name": "string",
        "population": "bigint",
        "year": "int",
        "total_emissions_tonnes": "double",
        "installation_count": "bigint",
        "emissions_per_capita": "double",
        "yoy_pct_change": "double",
    },
    key=("country_code", "year"),
    nullable=("country_name", "population", "emissions_per_capita", "yoy_pct_change"),
)

SECTOR_MART = Table(
    "mart",
    "mart_sector_trends",
    {
        "sector": "string",
        "country_code": "string",
        "year": "int",
        "total_emissions_tonnes": "double",
        "installation_count": "bigint",
    },
    key=("sector", "country_code", "year"),
)

TOP_EMITTER_MART = Table(
    "mart",
    "mart_top_emitters",
    {
        "installation_id": "string",
        "installation_name": "string",
        "country_code": "string",
        "sector": "string",
        "year": "int",
        "total_emissions_tonnes": "double",
        "rank_in_year": "bigint",
    },
    key=tuple(INSTALLATION_YEAR_KEY),
)

COMPLIANCE_MART = Table(
    "mart",
    "mart_compliance_gap",
    {
        "country_code": "string",
        "year": "int",
        "allocated_tonnes": "double",
        "surrendered_tonnes": "double",
        "verified_tonnes": "double",
        "compliance_gap_tonnes": "double",
    },
    key=("country_code", "year"),
)

FORECAST_MART = Table(
    "mart",
    "mart_emissions_forecast",
    {
        "country_code": "string",
        "year": "int",
        "forecast_tonnes": "double",
        "lower_band": "double",
        "upper_band": "double",
        "model": "string",
        "_generated_at": "timestamp",
        "_source_file": "string",
    },
    key=("country_code", "year", "model"),
)

INSTALLATION_FORECAST_MART = Table(
    "mart",
    "mart_installation_forecast",
    {
        "installation_id": "string",
        **{
            name: dtype
            for name, dtype in FORECAST_MART.columns.items()
            if name != "country_code"
        },
    },
    key=(*INSTALLATION_YEAR_KEY, "model"),
)

ANOMALY_MART = Table(
    "mart",
    "mart_emissions_anomalies",
    {
        "country_code": "string",
        "year": "int",
        "total_emissions_tonnes": "double",
        "yoy_pct": "double",
        "z_score": "double",
        "severity": "string",
        "_generated_at": "timestamp",
    },
    key=("country_code", "year"),
    nullable=("yoy_pct", "z_score"),
)

DATA_TEST_RESULTS = Table(
    "staging",
    "data_test_results",
    {
        "relation": "string",
        "column_name": "string",
        "test_name": "string",
        "failures": "bigint",
        "passed": "boolean",
        "tested_at": "timestamp",
    },
    key=("relation", "column_name", "test_name"),
)

# Tables loaded from feeds, in the order in which a refresh overwrites them.
SOURCE_TABLES = {table.name: table for table in (INSTALLATIONS, EMISSIONS, ALLOWANCES)}
MODEL_INPUTS = (*SOURCE_TABLES.values(), COUNTRY_CODES)
MARTS = (COUNTRY_MART, SECTOR_MART, TOP_EMITTER_MART, COMPLIANCE_MART)
FORECAST_AND_ANOMALY_MARTS = (FORECAST_MART, ANOMALY_MART)
WAREHOUSE_TABLES = (
    *MODEL_INPUTS,
    REJECTED_ROWS,
    INSTALLATION_HISTORY,
    DATA_TEST_RESULTS,
    *MARTS,
    *FORECAST_AND_ANOMALY_MARTS,
    INSTALLATION_FORECAST_MART,
)


def source_table(name: str) -> Table:
    """Return the raw table that the feed ``name`` is loaded into."""
    if name not in SOURCE_TABLES:
        raise ValueError(
            f"{name!r} is not a source table; choose from {', '.join(SOURCE_TABLES)}"
        )
    return SOURCE_TABLES[name]
