"""Read a folder containing one Parquet file or folder per table, named ``<table>.parquet``."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fluebook.sources.files import Folder
from fluebook.tables import MODEL_INPUTS, REJECTED_ROWS

FEED_NAMES = {
    "installations": "installation_feed",
    "emissions": "emission_feed",
    "allowances": "allowance_feed",
}

# Inputs with a fixed schema. Feeds are excluded because they may gain or lose columns.
SCHEMAS = {
    **{table.name: table.ddl for table in (*MODEL_INPUTS, REJECTED_ROWS)},
    "source_files": (
        "file_id bigint, source_table string, file_name string, origin string, csv_text string"
    ),
    "installation_extracts": (
        "installation_id string, extracted_at timestamp, name string, country_code string, "
        "sector string, latitude double, longitude double"
    ),
    "emission_changes": (
        "change_id bigint, change_kind string, installation_id string, year int, "
        "activity_type string, verified_tonnes double, reporting_date date, "
        "changed_at timestamp, captured_at timestamp"
    ),
}

# A streaming source needs its schema before the first file arrives.
STREAM_SCHEMAS = {
    **SCHEMAS,
    "emission_feed": (
        "line_no bigint, installation_id string, year string, activity_type string, "
        "verified_tonnes string, reporting_date string, unit string, remark string, "
        "source_file string"
    ),
    "allowance_feed": (
        "line_no bigint, installation_id string, year string, allocated_tonnes string, "
        "surrendered_tonnes string, source_file string"
    ),
}


@dataclass(frozen=True)
class Dataset(Mapping[str, DataFrame]):
    """A lazy mapping of names to the tables in a folder. A table need not exist until accessed."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in FEED_NAMES.values():
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter([*SCHEMAS, *FEED_NAMES.values()])

    def __len__(self) -> int:
        return len(SCHEMAS) + len(FEED_NAMES)

    def feed(self, table_name: str) -> DataFrame:
        """Return the input feed for source table ``table_name``."""
        return self[FEED_NAMES[table_name]]

    def feeds(self) -> dict[str, DataFrame]:
        return {table_name: self.feed(table_name) for table_name in FEED_NAMES}

    def delivery(self) -> dict[str, DataFrame]:
        """Return the inputs of a full refresh: the three feeds and the country lookup."""
        return {**self.feeds(), "country_codes": self["country_codes"]}

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(STREAM_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self.path(name)
        if Folder(self.spark, self.folder).is_file(f"{name}.parquet"):
            # A file stream accepts a folder or a glob, but not a plain path to a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        # By default, Spark skips files more than a week older than the newest one.
        return reader.option("maxFileAge", "36500d").parquet(path)
