"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are committed. Instead, every
write goes to a new folder, and a small manifest file lists the folders that make up each table::

    <root>/raw/emissions/<write id>/year=2019/part-*.parquet
    <root>/_published/0000000042.json

A job stages any number of tables and then publishes them with a single new manifest. Readers see
all of those changes or none, and a job that fails earlier leaves only unreferenced folders.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fluebook.errors import ConflictingWrite
from fluebook.sources.catalog import LAYERS, Catalog, read_options
from fluebook.sources.files import Folder
from fluebook.sources.scratch import scratch_folder
from fluebook.tables import Table

MAX_WRITES_PER_PARTITION = 32
# Sorted tables are read a few keys at a time, and a page is the smallest unit a scan can skip.
_ROWS_PER_SORTED_PAGE = 256
_MANIFEST_DIR = "_published"
_WRITE_ID_GLOB = "[0-9a-f]" * 32


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet published; ``rows`` reads it back.

    ``replaces`` lists the partitions to overwrite: empty for an append, ``None`` for the whole
    table. ``supersedes`` lists the existing folders being replaced, as of the start of the write.
    ``marks`` are progress markers that are published with the write.
    """

    table: Table
    folders: tuple[str, ...]
    rows: DataFrame
    replaces: Collection[int] | None
    supersedes: Sequence[str]
    marks: Mapping[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> list[int]:
        return _list_partition_values(self.folders)

    def conflicts_with(self, existing: Sequence[str]) -> bool:
        """Return whether the data this write replaces has changed since it was staged."""
        return (
            not set(_filter_by_partitions(existing, self.replaces))
            <= set(self.supersedes)
            <= set(existing)
        )

    def applied_to(self, existing: Sequence[str]) -> list[str]:
        """Return the folders the table will consist of once this write is published."""
        superseded = set(self.supersedes)
        folders = [
            *(folder for folder in existing if folder not in superseded),
            *self.folders,
        ]
        # An empty partitioned write leaves a folder without partitions; only an empty table needs it.
        return [
            folder for folder in folders if _parse_partition_value(folder) is not None
        ] or folders


class Warehouse:
    """Reads, stages and publishes the tables under one root folder."""

    def __init__(
        self, spark: SparkSession, root: str, namespace_prefix: str = ""
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.catalog = Catalog(spark, self.folder.path, namespace_prefix)
        self._publishing = Lock()
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch storage that is deleted on application exit."""
        return cls(spark, scratch_folder(spark), f"trial_{uuid4().hex[:12]}_")

    @classmethod
    @contextmanager
    def temporary_with_names(cls, spark: SparkSession) -> Iterator["Warehouse"]:
        """Yield a temporary warehouse whose catalog entries do not outlive its files.

        Metastore entries are dropped on exit; DataFrames created inside the context remain valid.
        """
        warehouse = cls.temporary(spark)
        warehouse.catalog.create_namespaces()
        try:
            yield warehouse
        finally:
            if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
                for layer in LAYERS:
                    spark.sql(
                        f"DROP DATABASE {warehouse.catalog.namespace(layer)} CASCADE"
                    )

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of the published table, which later commits do not affect.

        A table that was never published is empty.
        """
        return self._scan(table, _filter_by_partitions(self.folders(table), partitions))

    def read_with_partitions(self, table: Table) -> tuple[DataFrame, list[int]]:
        """Return the results of ``read`` and ``partitions`` from the same snapshot."""
        folders = self.folders(table)
        return self._scan(table, folders), _list_partition_values(folders)

    def folders(self, table: Table) -> list[str]:
        """List the folders of the published table. The list changes whenever its data does."""
        return self._newest_manifest()["tables"].get(_table_path(table), [])

    def has(self, table: Table) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return bool(self.folders(table))

    def partitions(self, table: Table) -> list[int]:
        """List the published partition values, each repeated once per write it contains."""
        return _list_partition_values(self.folders(table))

    def mark(self, name: str) -> Any:
        """Return a progress marker that a job published with its tables, or ``None``."""
        return self._newest_manifest()["marks"].get(name)

    def stage(
        self, table: Table, df: DataFrame, partitions: Collection[int] | None = None
    ) -> StagedWrite:
        """Stage an overwrite of the whole table, or of the given partitions only."""
        write_id = uuid4().hex
        superseded = _filter_by_partitions(self.folders(table), partitions)
        column = table.partition_column
        df = table.conform(df)
        if column:
            df = repartition_for_write(df, column)
        if table.sort_column:
            df = df.sortWithinPartitions(column, table.sort_column)
        writer = df.write.partitionBy(column) if column else df.write
        if table.sort_column:
            writer = writer.option(
                "parquet.page.row.count.limit", _ROWS_PER_SORTED_PAGE
            )
        writer.parquet(f"{self._base(table)}/{write_id}")
        partition_dirs = (
            self.folder.names(f"{_table_path(table)}/{write_id}/{column}=*")
            if column
            else []
        )
        folders = tuple(f"{write_id}/{name}" for name in partition_dirs) or (write_id,)
        return StagedWrite(
            table, folders, self._scan(table, folders), partitions, superseded
        )

    def stage_append(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage an append to the table."""
        return self.stage(table, df, partitions=())

    def stage_compaction(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_writes: int = MAX_WRITES_PER_PARTITION,
    ) -> list[StagedWrite]:
        """Compact the small writes of each partition that has at least ``max_writes`` writes.

        A write larger than all smaller ones combined is skipped, so frequent small appends do not
        repeatedly rewrite a large table. Returns at most one staged write.
        """
        existing, to_compact = self.folders(table), []
        for partition, write_count in Counter(
            map(_parse_partition_value, existing)
        ).items():
            if write_count < max_writes:
                continue
            folders = _filter_by_partitions(existing, [partition])
            by_size = sorted(
                (self.folder.size(f"{_table_path(table)}/{f}"), f) for f in folders
            )
            while len(by_size) > 2 and 2 * by_size[-1][0] > sum(
                size for size, _ in by_size
            ):
                by_size.pop()
            to_compact += [folder for _, folder in by_size]
        if not to_compact:
            return []
        write = self.stage_append(table, combine(self._scan(table, to_compact)))
        return [replace(write, supersedes=to_compact)]

    def publish(
        self, *writes: StagedWrite, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the staged writes, in order, and the progress markers in ``marks``.

        Raises ``ConflictingWrite`` instead of overwriting rows published by a concurrent job.
        """
        with self._publishing:
            manifest = self._advance(
                lambda current: _build_next_manifest(current, writes, marks or {})
            )
            if writes and self.catalog.has_namespaces():
                self._bind({write.table for write in writes}, manifest)

    def update_mark(self, name: str, update_fn: Callable[[Any], Any]) -> Any:
        """Atomically apply ``update_fn`` to a progress marker and return the published value."""

        def apply_update(current: Mapping[str, Any]) -> dict[str, Any]:
            return _build_next_manifest(
                current, (), {name: update_fn(current["marks"].get(name))}
            )

        with self._publishing:
            return self._advance(apply_update)["marks"][name]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage and publish a full overwrite of the table, and return the stored rows."""
        write = self.stage(table, df)
        self.publish(write)
        return write.rows

    def expose(self, *tables: Table) -> None:
        """Register the already published ``tables`` in the catalog, and any published later."""
        with self._publishing:
            self.catalog.create_namespaces()
            self._bind(tables, self._newest_manifest())

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed or in-progress writes for a retention job to review.

        The warehouse deletes nothing itself, since a reader may still be using an older snapshot.
        """
        unused = []
        for table_path, folders in self._newest_manifest()["tables"].items():
            active_write_ids = {folder.split("/")[0] for folder in folders}
            for write_id in self.folder.names(f"{table_path}/{_WRITE_ID_GLOB}"):
                candidates = [write_id]
                if write_id in active_write_ids:
                    partition_dirs = self.folder.names(f"{table_path}/{write_id}/*=*")
                    candidates = [f"{write_id}/{name}" for name in partition_dirs]
                unused += [
                    f"{self.folder.path}/{table_path}/{f}"
                    for f in candidates
                    if f not in folders
                ]
        return unused

    def _advance(self, build_next: Callable[[dict], dict]) -> dict[str, Any]:
        """Commit the next manifest version, retrying if another job commits first."""
        while True:
            manifest = build_next(self._newest_manifest())
            name = _manifest_name(manifest["number"])
            if self.folder.create_text(name, json.dumps(manifest, indent=1)):
                self._last_seen = manifest["number"]
                return manifest

    def _bind(self, tables: Collection[Table], manifest: Mapping[str, Any]) -> None:
        for table in tables:
            folders = manifest["tables"].get(_table_path(table))
            if folders and table.layer in LAYERS:
                self.catalog.bind_table(table, self._base(table), folders)

    def _newest_manifest(self) -> dict[str, Any]:
        """Read the latest manifest.

        Streams write one manifest per batch, so list them only if another job has published.
        """
        version = self._last_seen
        exists = self.folder.exists
        if exists(_manifest_name(version + 1)) or not exists(_manifest_name(version)):
            name = self.folder.last_name(f"{_MANIFEST_DIR}/*.json")
            if name is None:
                return {"number": 0, "tables": {}, "marks": {}}
            version = self._last_seen = int(name.removesuffix(".json"))
        return json.loads(self.folder.read_text(_manifest_name(version)))

    def _base(self, table: Table) -> str:
        return f"{self.folder.path}/{_table_path(table)}"

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        base_path = self._base(table)
        reader = self.spark.read.schema(table.ddl).options(
            **read_options(table, base_path)
        )
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *table.columns
        )


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by the partition column so that tasks write fewer, larger files.

    Adaptive query execution splits a large partition across many tasks. Without it the DataFrame
    is returned unchanged, because one task per partition would be worse than small files.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", column) if aqe_enabled else df


def _build_next_manifest(
    current: Mapping[str, Any], writes: Sequence[StagedWrite], marks: Mapping[str, Any]
) -> dict[str, Any]:
    tables = dict(current["tables"])
    all_marks = {**current["marks"], **marks}
    for write in writes:
        table_path = _table_path(write.table)
        if write.conflicts_with(tables.get(table_path, [])):
            raise ConflictingWrite(
                f"{write.table.qualified_name} changed while it was rewritten"
            )
        tables[table_path] = write.applied_to(tables.get(table_path, []))
        all_marks.update(write.marks)
    return {"number": current["number"] + 1, "tables": tables, "marks": all_marks}


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_DIR}/{version:010d}.json"


def _table_path(table: Table) -> str:
    return f"{table.layer}/{table.name}"


def _parse_partition_value(folder: str) -> int | None:
    _, separator, value = folder.partition("=")
    return int(value) if separator else None


def _filter_by_partitions(
    folders: Sequence[str], partitions: Collection[int] | None
) -> list[str]:
    selected = set(partitions or ())
    return [
        f
        for f in folders
        if partitions is None or _parse_partition_value(f) in selected
    ]


def _list_partition_values(folders: Sequence[str]) -> list[int]:
    return sorted(
        value for value in map(_parse_partition_value, folders) if value is not None
    )
