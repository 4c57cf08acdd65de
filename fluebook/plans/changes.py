"""Convert the upstream change data capture (CDC) log into report versions.

A version has the report's key, ``verified_tonnes`` (null if the report is deleted),
``reporting_date`` and ``last_change_id`` (null for the initial load). The highest id per key takes
precedence, so merging versions is order-independent and idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by

from fluebook.tables import EMISSIONS, REPORT_KEY, Table

EMISSION_VERSIONS = Table(
    "staging",
    "emission_versions",
    {**EMISSIONS.without_lineage().columns, "last_change_id": "bigint"},
    key=EMISSIONS.key,
    nullable=("verified_tonnes", "reporting_date", "last_change_id"),
    partition_column="year",
)
_INITIAL_CHANGE_ID = -(2**63)


def versions_from_emissions(emissions: DataFrame) -> DataFrame:
    """Convert stored reports into initial versions, which any change supersedes."""
    return emissions.selectExpr(
        *REPORT_KEY,
        "verified_tonnes",
        "reporting_date",
        "CAST(NULL AS BIGINT) AS last_change_id",
    )


def versions_from_changes(changes: DataFrame) -> DataFrame:
    """Convert each change into a version, ignoring unknown kinds and upserts with null tonnes."""
    is_upsert = "change_kind IN ('insert', 'update') AND verified_tonnes IS NOT NULL"
    return changes.filter(f"change_kind = 'delete' OR ({is_upsert})").selectExpr(
        *REPORT_KEY,
        f"if({is_upsert}, verified_tonnes, NULL) AS verified_tonnes",
        f"if({is_upsert}, reporting_date, NULL) AS reporting_date",
        "change_id AS last_change_id",
    )


def deciding_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per key, keeping tombstones so older changes cannot restore a row.

    Any additional column must be functionally dependent on the key.
    """
    return versions.groupBy(*versions.drop(*EMISSION_VERSIONS.nullable).columns).agg(
        max_by("verified_tonnes", _log_position()).alias("verified_tonnes"),
        max_by("reporting_date", _log_position()).alias("reporting_date"),
        F.max("last_change_id").alias("last_change_id"),
    )


def _log_position() -> Column:
    return coalesce("last_change_id", lit(_INITIAL_CHANGE_ID))
