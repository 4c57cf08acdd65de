"""Pack documents into fixed-window token sequences with best-fit decreasing bin packing.

Documents longer than the window are first split into full-window chunks and a remainder. Chunks
are hash-partitioned into shards of a few thousand, which is enough to fill all but a shard's last
window. Spark sorts each shard by length, and a task streams through it, assigning each chunk to
the open window with the smallest remaining capacity that fits it.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from fluebook.llm.arrays import (
    binary_array,
    get_string_bytes,
    run_start_mask,
    list_array,
    concat_ranges,
    row_numbers,
)
from fluebook.llm.rows import text_or_empty
from fluebook.llm.tasks import map_slices, prepare_executors
from fluebook.llm.tokenizing import ID_TYPE, TextEncoder
from fluebook.operators.skew import make_temp_column_name

DOCUMENTS_PER_SHARD = 2048
# Duplicate rows hash to the same shard, so close its windows past this many chunks to bound memory.
_MAX_BUFFERED_CHUNKS = 4 * DOCUMENTS_PER_SHARD

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_POSITION_COLS = ("sequence_id", "offset")
_CHUNK_FIELDS = ("offset", "length", "doc_id", "start")
_SEQUENCE_SCHEMA_TEMPLATE = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{}>>"
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    with_doc_tokens: bool = False,
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds little-endian 32-bit integers and is padded to the window, unless ``n_tokens`` is
    a power of two. ``pieces`` lists each chunk's origin and position, as described in
    ``chunk_documents`` and ``assign_chunk_positions``. ``with_doc_tokens`` adds the token count of
    each chunk's document. The token ids go through a single Spark shuffle.
    """
    fields = [*_CHUNK_FIELDS, "doc_tokens"] if with_doc_tokens else [*_CHUNK_FIELDS]

    def assemble_sequences(batch: pa.RecordBatch) -> pa.RecordBatch:
        sequence_starts = np.flatnonzero(batch["offset"].to_numpy() == 0)
        token_counts = np.add.reduceat(batch["length"].to_numpy(), sequence_starts)
        sequences = np.split(
            get_string_bytes(batch["ids"]).view(ID_TYPE), np.cumsum(token_counts)[:-1]
        )
        padding = np.full(window, pad_id, ID_TYPE)
        padded = [
            ids.tobytes()
            + (b"" if len(ids).bit_count() == 1 else padding[len(ids) :].tobytes())
            for ids in sequences
        ]
        chunk_metadata = batch.select(fields).to_struct_array()
        chunk_lists = list_array(
            chunk_metadata, np.diff(sequence_starts, append=len(batch))
        )
        columns = [
            batch["sequence_id"].take(sequence_starts),
            token_counts,
            padded,
            chunk_lists,
        ]
        return pa.record_batch(columns, ["sequence_id", "n_tokens", "ids", "pieces"])

    chunks = chunk_documents(docs, encoder, window, id_col, text_col)
    schema = _SEQUENCE_SCHEMA_TEMPLATE.format(
        ", ".join(f"{name} bigint" for name in fields)
    )
    return _pack(chunks, window, compute_num_shards(docs), assemble_sequences, schema)


def compute_num_shards(docs: DataFrame) -> int:
    """Return the number of shards needed, given at most one partial chunk per document."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def chunk_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    window: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. Null or empty text yields only the end token, and
    long text yields full-window chunks and a remainder. Duplicate rows yield duplicate chunks.
    Null ids are preserved, other columns are ignored, and empty input yields no chunks.
    """
    if window < 1:
        raise ValueError("window must be positive")

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, token_counts = encoder.encode(batch["text"])
        chunk_counts = -(-token_counts // window)
        doc_idx = row_numbers(chunk_counts)
        start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        length = np.minimum(token_counts[doc_idx] - start, window)
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": token_counts[doc_idx],
            "ids": binary_array(ids, length),
        }

    doc_id = col(id_col).cast("bigint").alias("doc_id")
    return map_slices(
        docs.select(doc_id, text_or_empty(text_col).alias("text")),
        chunk_batch,
        _CHUNK_SCHEMA,
    )


def assign_chunk_positions(chunks: DataFrame, window: int, shards: int) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, laying chunks out contiguously from 0.

    Ties in length are broken by ``doc_id`` and ``start``, so the result does not depend on how the
    input is partitioned. Existing columns with the output names are overwritten, and all others
    are passed through. Sequence ids are unique but not consecutive.
    """
    chunks = chunks.drop(*_POSITION_COLS)
    schema = StructType(
        [*chunks.schema, *(StructField(name, LongType()) for name in _POSITION_COLS)]
    )
    return _pack(chunks, window, shards, lambda batch: batch, schema)


def _pack(
    chunks: DataFrame,
    window: int,
    shards: int,
    finalize: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Pack chunks into sequences and apply ``finalize`` to sorted batches of complete sequences."""
    shard_col = make_temp_column_name("shard", chunks)

    def assign_positions(
        batch: pa.RecordBatch, shard: int, windows: "OpenWindows"
    ) -> pa.RecordBatch:
        window_ids, offsets = np.array(
            [windows.put(length) for length in batch["length"].tolist()]
        ).T
        batch = batch.drop_columns([shard_col]).append_column(
            "sequence_id", window_ids * shards + shard
        )
        return batch.append_column("offset", offsets)

    def finalize_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return finalize(
            pa.concat_batches(buffer).sort_by(
                [(name, "ascending") for name in _POSITION_COLS]
            )
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_shard = groupby(
            _split_batches_by_key(batches, shard_col),
            lambda batch: batch[shard_col][0].as_py(),
        )
        for shard, shard_batches in by_shard:
            windows, buffer = OpenWindows(window), []
            for batch in shard_batches:
                buffer.append(assign_positions(batch, shard, windows))
                if (
                    not windows.any_open()
                    or sum(map(len, buffer)) > _MAX_BUFFERED_CHUNKS
                ):
                    yield finalize_buffer(buffer)
                    buffer.clear()
                    windows.close_all()
            if buffer:
                yield finalize_buffer(buffer)
            pa.default_memory_pool().release_unused()

    prepare_executors(chunks.sparkSession)
    num_partitions = min(
        shards, int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        chunks.withColumn(
            shard_col, pmod(xxhash64("doc_id", "start", "length"), lit(shards))
        )
        .repartitionById(num_partitions, (col(shard_col) % num_partitions).cast("int"))
        .sortWithinPartitions(shard_col, desc("length"), "doc_id", "start")
        .mapInArrow(pack_partition, schema)
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of ``key_col`` changes."""
    for batch in batches:
        run_starts = np.flatnonzero(run_start_mask(batch[key_col].to_numpy())).tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
        )


class OpenWindows:
    """Open windows indexed by remaining capacity, with a segment tree of counts for best fit."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._opened = 0
        self.close_all()

    def close_all(self) -> None:
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def any_open(self) -> bool:
        return self._tree[1] > 0

    def put(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fit window, or a new one, and return the window id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        capacity = self._least_room(length)
        if capacity is None:
            window_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            window_id = self._with_room[capacity].pop()
            self._count(capacity, -1)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._count(capacity - length, 1)
        return window_id, self._window - capacity

    def _least_room(self, min_capacity: int) -> int | None:
        tree = self._tree
        node = self._leaves + min_capacity
        while not tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, capacity: int, change: int) -> None:
        node = self._leaves + capacity
        while node:
            self._tree[node] += change
            node //= 2
