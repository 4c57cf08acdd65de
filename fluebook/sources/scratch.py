"""Scratch files, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fluebook.session import is_local
from fluebook.sources.files import Folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_subfolder("fluebook")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This avoids recomputation, truncates the lineage and gives Spark accurate size statistics: it
    broadcasts the rows in a join only if they are small enough, and can otherwise split skewed
    partitions on the other side of the join.
    """
    return _materialize_parquet(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``materialize`` whose files are deleted when the context exits."""
    with Folder(spark, _get_checkpoint_root(spark)).working_subfolder(
        "fluebook"
    ) as folder:
        yield lambda rows: _materialize_parquet(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, unless the session already configures it.

    By default, shuffle files remain until garbage collection, so they accumulate in long jobs.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fluebook-"))
    return sc.getCheckpointDir()
