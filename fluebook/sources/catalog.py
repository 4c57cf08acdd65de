"""Names in Spark's catalog (``raw.emissions``, ``mart.mart_top_emitters``) for stored tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fluebook.functions.text import literal, quoted
from fluebook.sources.files import Folder
from fluebook.tables import Table

# Layers registered in the catalog. A fourth, "state", holds the jobs' internal working tables.
LAYERS = ("raw", "staging", "mart")


class Catalog:
    """Manage a warehouse's catalog namespaces. A ``prefix`` avoids collisions between warehouses.

    All tables are external, so dropping one does not delete its data.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self._spark = spark
        self._root = root
        self._prefix = prefix

    def namespace(self, layer: str) -> str:
        return quoted(self._prefix + layer)

    def name_of(self, table: Table) -> str:
        return f"{self.namespace(table.layer)}.{table.name}"

    def create_namespaces(self) -> None:
        """Create the three namespaces, storing the owning warehouse's root in their comments."""
        if self.has_namespaces():
            return
        for layer in LAYERS:
            location = literal(f"{self._root}/_namespaces/{layer}")
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                f"COMMENT {literal(self._root)} LOCATION {location}"
            )
        if not self.has_namespaces():
            raise ValueError(
                f"{self.namespace(LAYERS[-1])} is taken; choose another prefix"
            )

    def has_namespaces(self) -> bool:
        """Return whether the namespaces exist and belong to this warehouse."""
        catalog = self._spark.catalog
        last_db = self.namespace(LAYERS[-1])
        return (
            catalog.databaseExists(last_db)
            and catalog.getDatabase(last_db).description == self._root
        )

    def knows(self, table: Table) -> bool:
        return self._spark.catalog.tableExists(self.name_of(table))

    def bind_table(
        self, table: Table, base_path: str, folders: Sequence[str] = ()
    ) -> None:
        """Register the table at ``folders`` under ``base_path``, or at ``base_path`` itself."""
        name = self.name_of(table)
        base_dir = Folder(self._spark, base_path)
        if not self.knows(table):
            options = read_options(table, base_dir.path) if folders else {}
            options_sql = ", ".join(
                f"{key} {literal(value)}" for key, value in options.items()
            )
            clause = f"OPTIONS ({options_sql})" if options_sql else ""
            # The metastore creates a new table's directory, so the location cannot be a glob yet.
            location = literal(
                "/".join([base_dir.path, *(f.partition("/")[0] for f in folders[:1])])
            )
            self._spark.sql(
                f"CREATE TABLE {name} ({table.ddl}) USING parquet {clause} LOCATION {location}"
            )
        self._spark.sql(
            f"ALTER TABLE {name} SET LOCATION {literal(_resolve_location(base_dir, folders))}"
        )

    def bind_view(self, layer: str, name: str, statement: str) -> str:
        """Create or replace a view and return its qualified name."""
        full_name = f"{self.namespace(layer)}.{name}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {statement}")
        return full_name

    def query(self, statement: str, parameters: Sequence[Any] = ()) -> DataFrame:
        """Run SQL with ``?`` placeholders. Parameters are bound as values, never parsed as SQL."""
        return self._spark.sql(statement, args=list(parameters) or None)


def read_options(table: Table, base_path: str) -> dict[str, str]:
    """Return the Parquet options for reading partition directories from different writes."""
    if table.partition_column is None:
        return {}
    return {"basePath": base_path, "ignoreInvalidPartitionPaths": "true"}


def _resolve_location(base_dir: Folder, folders: Sequence[str]) -> str:
    """Return a directory path if the table consists of exactly one write, otherwise a glob."""
    if not folders:
        return base_dir.path
    write_id = folders[0].partition("/")[0]
    write_folders = {
        f"{write_id}/{part}" for part in base_dir.names(f"{write_id}/*=*")
    } or {write_id}
    path_pattern = (
        write_id if write_folders == set(folders) else "{" + ",".join(folders) + "}"
    )
    return f"{base_dir.path}/{path_pattern}"
