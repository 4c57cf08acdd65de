"""Run NumPy code over texts inside Spark tasks, a few megabytes at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from fluebook.llm.rows import text_or_empty
from fluebook.operators.skew import make_temp_column_name
from fluebook.sources.files import Folder
from fluebook.sources.scratch import scratch_folder

# Working arrays use about 30x the memory of the text slice itself.
SLICE_BYTES = 3 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_NO_BYTE_LIMIT = str(2**31 - 1)
_NARROW_ROW_BYTES = 32

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_PREPARE_LOCK = Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it.

    Also caps Arrow batches at ``SLICE_BYTES`` unless the session already sets a byte limit. Each
    batch has several off-heap copies, and workers retain that memory afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    with _PREPARE_LOCK:
        if spark.sparkContext in _PREPARED_CONTEXTS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, module in _iter_module_files(files("fluebook"), "fluebook"):
                archive.writestr(path, module.read_bytes())
        folder = Folder(spark, scratch_folder(spark))
        name = f"fluebook-{uuid4().hex}.zip"
        folder.create_file(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{name}")
        _PREPARED_CONTEXTS.add(spark.sparkContext)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only, for actions that send narrow rows to Python.

    With a byte limit, Spark checks the batch size after every row, which for narrow rows takes
    several times as long as the transfer. The session config is restored on exit.
    """
    prepare_executors(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING) == _NO_BYTE_LIMIT:
        yield
        return
    saved_conf = {
        key: spark.conf.get(key, None)
        for key in (_BATCH_BYTES_SETTING, _BATCH_ROWS_SETTING)
    }
    spark.conf.set(_BATCH_ROWS_SETTING, SLICE_BYTES // _NARROW_ROW_BYTES)
    spark.conf.set(_BATCH_BYTES_SETTING, _NO_BYTE_LIMIT)
    try:
        yield
    finally:
        for key, value in saved_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Slice ``rows`` by ``text`` size and apply ``function``, which yields dicts of columns."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                for columns in function(batch[row_slice]):
                    yield pa.RecordBatch.from_pydict(columns, schema)
            pa.default_memory_pool().release_unused()

    prepare_executors(rows.sparkSession)
    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def annotate(
    docs: DataFrame,
    text_col: str,
    function: Callable[[pa.Array], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns ``function`` computes from ``text_col``, replacing any with the same name."""

    @arrow_udf(from_arrow_schema(schema))
    def annotate_batch(texts: pa.Array) -> pa.Array:
        results = (function(texts[row_slice]) for row_slice in text_slices(texts))
        batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in results]
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    prepare_executors(docs.sparkSession)
    temp_col = make_temp_column_name("annotation", docs)
    annotated = docs.withColumn(temp_col, annotate_batch(text_or_empty(text_col)))
    return annotated.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def _iter_module_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
