"""Tables hash-partitioned by installation, so a batch's cost scales with the data it affects.

A change batch spans nearly all years but few installations. Incremental jobs therefore bucket
their tables by installation and sort the files by installation ID.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fluebook.operators.combining import union_by_name, touched_by, untouched_by
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.tables import Table

BUCKET = "bucket"
# Read once, when a warehouse's first bucketed table is created, then persisted in the warehouse.
BUCKET_COUNT_SETTING = "spark.fluebook.buckets"
DEFAULT_BUCKET_COUNT = 32
# Maximum number of IDs to push down to the scan so it can skip pages that contain none of them.
MAX_LISTED_IDS = 500
# For longer IN lists, Parquet's page index would filter only on the min and max values.
_IDS_PER_LIST = 10


def bucketed_table(
    layer: str,
    name: str,
    columns: Mapping[str, str],
    key: Iterable[str],
    nullable: tuple[str, ...] = (),
) -> Table:
    """Define a table with the given columns plus a ``BUCKET`` partition column."""
    sort_by = "installation_id" if "installation_id" in columns else None
    return Table(
        layer, name, {**columns, BUCKET: "int"}, tuple(key), nullable, BUCKET, sort_by
    )


def with_bucket(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the ``BUCKET`` column, computed from a hash of the installation ID."""
    configured = int(
        warehouse.spark.conf.get(BUCKET_COUNT_SETTING, str(DEFAULT_BUCKET_COUNT))
    )
    count = warehouse.mark("buckets") or warehouse.update_mark(
        "buckets", lambda old: old or configured
    )
    return df.withColumn(
        BUCKET, pmod(xxhash64("installation_id"), lit(count)).cast("int")
    )


class BatchScope:
    """The buckets and ``key`` values affected by the staged ``batches``."""

    def __init__(
        self, warehouse: Warehouse, key: Sequence[str], *batches: StagedWrite
    ) -> None:
        self.buckets = sorted(
            {bucket for batch in batches for bucket in batch.partitions}
        )
        self._warehouse, self._key = warehouse, key
        self._keys = union_by_name(batch.rows.select(*key) for batch in batches)

    def read(self, table: Table) -> DataFrame:
        """Read published rows for the affected keys, matching on the key columns the table has."""
        df = self.read_around(table)
        if not self._warehouse.has(table):
            return df
        return touched_by(
            df, self._keys, [name for name in self._key if name in table.columns]
        )

    def read_around(self, table: Table) -> DataFrame:
        """Read published rows for the affected keys, plus any others the scan cannot prune."""
        df = self._warehouse.read(table, self.buckets)
        if self._warehouse.has(table) and len(self._some_ids) <= MAX_LISTED_IDS:
            return df.filter(_build_id_filter(self._some_ids))
        return df

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage the affected buckets, replacing all rows for the affected keys with ``df``."""
        unchanged = untouched_by(
            self._warehouse.read(table, self.buckets), self._keys, self._key
        )
        replacements = table.conform(with_bucket(self._warehouse, df))
        return self._warehouse.stage(
            table, unchanged.unionByName(replacements), self.buckets
        )

    @cached_property
    def _some_ids(self) -> list[str]:
        ids = self._keys.select("installation_id").distinct()
        return [row.installation_id for row in ids.take(MAX_LISTED_IDS + 1)]


def _build_id_filter(ids: list[str]) -> Column:
    if len(ids) <= _IDS_PER_LIST:
        return col("installation_id").isin(ids)
    return _build_id_filter(ids[::2]) | _build_id_filter(ids[1::2])
