"""Merge-on-read tables that support frequent small upserts without a full rewrite."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fluebook.sources.warehouse import MAX_WRITES_PER_PARTITION, StagedWrite, Warehouse
from fluebook.tables import Table


@dataclass(frozen=True)
class View:
    """A catalog view that takes the first row per key by SQL ``order``, then filters on ``shown``."""

    name: str
    order: str
    shown: str = "true"


@dataclass(frozen=True)
class UpsertTable:
    """A partitioned table where upserts are appends, so their cost depends only on the batch size.

    ``combine`` reduces its input to one row per key and must be commutative and associative. It is
    applied at read time to partitions with multiple writes, and when compacting the small writes
    of a partition that has reached ``max_writes``.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    max_writes: int = MAX_WRITES_PER_PARTITION
    view: View | None = None

    def stage(self, warehouse: Warehouse, df: DataFrame) -> list[StagedWrite]:
        """Stage the writes for one upsert. The first holds the batch itself, one row per key."""
        batch_write = warehouse.stage_append(
            self.table, self.combine(self.table.conform(df))
        )
        return [
            batch_write,
            *warehouse.stage_compaction(self.table, self.combine, self.max_writes),
        ]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the published table, merged to one row per key."""
        df, partitions = warehouse.read_with_partitions(self.table)
        unmerged_partitions = [
            part for part, count in Counter(partitions).items() if count > 1
        ]
        if not unmerged_partitions:
            return df
        needs_merge = col(self.table.partition_column).isin(*unmerged_partitions)
        return df.filter(~needs_merge).unionByName(self.combine(df.filter(needs_merge)))

    def expose(self, warehouse: Warehouse) -> None:
        """Register the table and its ``view`` in the catalog, if the table has been published."""
        if not warehouse.has(self.table):
            return
        warehouse.expose(self.table)
        window = f"PARTITION BY {', '.join(self.table.key)} ORDER BY {self.view.order}"
        table_name = warehouse.catalog.name_of(self.table)
        ranked_sql = (
            f"SELECT *, row_number() OVER ({window}) AS place FROM {table_name}"
        )
        columns = ", ".join(self.table.columns)
        view_sql = f"SELECT {columns} FROM ({ranked_sql}) WHERE place = 1 AND {self.view.shown}"
        warehouse.catalog.bind_view(self.table.layer, self.view.name, view_sql)
