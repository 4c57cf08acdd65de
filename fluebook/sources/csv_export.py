"""Export emissions for national users as UTF-8 CSV files with headers, partitioned by country.

Partition paths are stable, e.g. ``<target>/country=DE``. A rerun stages all its files under
``<target>.versions`` before swapping the directories, so a failed run leaves the export unchanged.
Replaced directories are retained there, outside the path that consumers read.
"""

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from fluebook.operators.skew import salted_join
from fluebook.sources.csv_files import CSV_OPTIONS
from fluebook.sources.files import Folder
from fluebook.sources.warehouse import repartition_for_write
from fluebook.tables import REPORT_KEY

COLUMNS = {
    "installation_id": "string",
    "year": "int",
    "activity_type": "string",
    "country_code": "string",
    "sector": "string",
    "installation_name": "string",
    "verified_tonnes": "double",
    "reporting_date": "date",
}
# Names may contain line breaks, so the files are not splittable. Keep them small instead.
ROWS_PER_FILE = 1_000_000
_EXPORT_GLOB = "{country=*,_SUCCESS}"


def export_by_country(
    emissions: DataFrame,
    installations: DataFrame,
    target: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Overwrite the export in ``target`` with the emissions of registered installations.

    Return the export path. Unrelated files in the target are preserved.
    """
    # Name the partition of a non-standard code by its hash, so that "de" and "DE" do not collide
    # on case-insensitive storage.
    code = col("country_code")
    hashed_code = concat(lit("other-"), md5(code))
    country = when(code.rlike(r"\A[A-Z]{2}\z"), code).otherwise(hashed_code)
    register = installations.select(
        "installation_id",
        "country_code",
        "sector",
        col("name").alias("installation_name"),
    )
    joined = salted_join(emissions, register, ["installation_id"], spread_by=REPORT_KEY)
    df = repartition_for_write(
        joined.select(*COLUMNS, country.alias("country")), "country"
    )

    spark = emissions.sparkSession
    target_dir = Folder(spark, target)
    versions_dir = Folder(spark, f"{target_dir.path}.versions")
    staging_dir = Folder(
        spark, f"{versions_dir.temporary_subfolder('unfinished')}/export"
    )
    writer = df.write.partitionBy("country").options(
        **CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(staging_dir.path, header=True, quoteAll=True)
    _swap_folders(
        target_dir,
        staging_dir,
        Folder(spark, f"{versions_dir.path}/replaced-{uuid4().hex}"),
    )
    return target_dir.path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a full export, or a single country partition, using the export schema."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, recursiveFileLookup=True)
    # Exported string columns are never null, so restore empty fields to empty strings.
    return reader.csv(path, header=True, multiLine=True, mode="FAILFAST").fillna("")


def _swap_folders(target_dir: Folder, staging_dir: Folder, backup_dir: Folder) -> None:
    """Swap in the staged partitions one at a time, rolling back all moves if any fails."""
    with ExitStack() as rollback:
        for name in sorted(
            {*target_dir.names(_EXPORT_GLOB), *staging_dir.names(_EXPORT_GLOB)},
            reverse=True,
        ):
            for source, destination in (
                (target_dir, backup_dir),
                (staging_dir, target_dir),
            ):
                if source.exists(name):
                    source.move(name, destination)
                    rollback.callback(destination.move, name, source)
        rollback.pop_all()
