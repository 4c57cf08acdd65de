"""Write the token ids of a corpus as compressed blocks in document order, and read them back.

A token folder holds two Parquet tables, so Spark can commit and split the files on any storage:

- ``blocks``: ``part`` (partition id, in ascending document id order), ``start`` (the block's token
  offset within the partition), ``n_tokens``, and the binary ``block``;
- ``parts``: ``part`` and ``part_start`` (the partition's global token offset). Written last.

Each block holds whole documents and can be decoded independently. Its little-endian layout is:

=========  ===============================================================================
4 bytes    CRC-32 of the rest of the block
4 bytes    ``FBT1``
4 x u32    document count, distinct token id count, index size, CRC-32 of the token ids
index      zlib-compressed: delta-encoded document ids (i64), their null mask (u8), token
           count per document (u32), delta-encoded distinct token ids (u32)
payload    each token id's rank among the distinct ids, encoded by ``range_coder.encode``
=========  ===============================================================================
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fluebook.llm import range_coder
from fluebook.llm.arrays import binary_array, row_starts
from fluebook.llm.rows import text_or_empty
from fluebook.llm.tasks import prepare_executors, text_slices
from fluebook.llm.tokenizing import ID_TYPE, TextEncoder

BLOCK_TOKENS = 2_000_000

_MAGIC = b"FBT1"
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<4s4I")
_BLOCK_SCHEMA = "part bigint, start bigint, n_tokens bigint, block binary"
_PART_SCHEMA = "part bigint, part_start bigint"


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or magic number validation."""


class Documents(NamedTuple):
    """Tokenized documents with flattened ``ids``; ``doc_ids[i]`` has ``counts[i]`` tokens."""

    doc_ids: pa.Array
    counts: np.ndarray
    ids: np.ndarray

    @classmethod
    def joined(cls, batches: list["Documents"]) -> "Documents":
        doc_ids, counts, ids = zip(*batches, strict=True)
        return cls(
            pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(ids)
        )

    def split(self, n_docs: int) -> tuple["Documents", "Documents"]:
        n_tokens = self.counts[:n_docs].sum()
        head = Documents(
            self.doc_ids[:n_docs], self.counts[:n_docs], self.ids[:n_tokens]
        )
        return head, Documents(
            self.doc_ids[n_docs:], self.counts[n_docs:], self.ids[n_tokens:]
        )


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize all rows and write them to a new token folder in ascending document id order.

    A null or empty text encodes to just the end token. A block is flushed once it reaches
    ``block_tokens``; documents are never split. Null ids sort first, ties are broken by a hash of
    the text, and duplicate rows are preserved. Other columns are ignored, and empty input produces
    a folder with no blocks. Raises if the folder already contains token files.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Documents]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, counts = encoder.encode(batch["text"][row_slice])
                yield Documents(batch["doc_id"][row_slice], counts, ids)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for documents in _iter_blocks(tokenize(batches), block_tokens):
            n_tokens = len(documents.ids)
            row = {
                "part": partition_id,
                "start": offset,
                "n_tokens": n_tokens,
                "block": pack_block(documents),
            }
            yield pa.RecordBatch.from_pylist([row])
            offset += n_tokens

    spark = docs.sparkSession
    prepare_executors(spark)
    doc_id = col(id_col).cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    sorted_texts = (
        texts.withColumn("tie", xxhash64("text")).orderBy("doc_id", "tie").drop("tie")
    )
    blocks = sorted_texts.mapInArrow(compress, _BLOCK_SCHEMA)
    blocks.write.parquet(f"{folder}/blocks", compression="none")

    # The unpartitioned window only processes one row per write task.
    partitions = (
        _blocks(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    partitions.select("part", partition_offset.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds little-endian 32-bit integers. Tasks raise ``CorruptBlockError`` on corrupt data.
    """

    def decompress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, block in zip(batch["start"], batch["block"], strict=True):
                doc_ids, counts, ids = unpack_block(block.as_py())
                doc_offsets = offset.as_py() + row_starts(counts)
                columns = [doc_ids, doc_offsets, counts, binary_array(ids, counts)]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    prepare_executors(spark)
    partitions = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
    with_offsets = _blocks(spark, folder).join(broadcast(partitions), "part")
    blocks = with_offsets.select(
        (col("part_start") + col("start")).alias("start"), "block"
    )
    return blocks.mapInArrow(
        decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def pack_block(documents: Documents) -> bytes:
    """Serialize documents into a self-contained block. Requires at least one token id."""
    doc_ids, counts, ids = documents
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present)
    id_to_rank = np.cumsum(present, dtype=np.int32) - 1
    columns = (
        np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0).astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        counts.astype("<u4"),
        np.diff(alphabet, prepend=0).astype("<u4"),
    )
    index = zlib.compress(b"".join(column.tobytes() for column in columns))
    header = _HEADER.pack(
        _MAGIC, len(counts), len(alphabet), len(index), zlib.crc32(ids)
    )
    body = header + index + range_coder.encode(id_to_rank[ids], len(alphabet))
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def unpack_block(block: bytes) -> Documents:
    """Deserialize ``pack_block`` output, verifying checksums of the bytes and the decoded ids."""
    checksum = block[: _CHECKSUM.size]
    body = block[_CHECKSUM.size :]
    if checksum != _CHECKSUM.pack(zlib.crc32(body)) or not body.startswith(_MAGIC):
        raise CorruptBlockError(
            "not a token block, or its bytes do not match their checksum"
        )
    _, n_docs, alphabet_size, index_size, ids_checksum = _HEADER.unpack_from(body)
    payload_offset = _HEADER.size + index_size
    index = np.frombuffer(
        zlib.decompress(body[_HEADER.size : payload_offset]), np.uint8
    )
    doc_id_deltas, nulls, counts, alphabet_deltas = np.split(
        index, np.cumsum([8, 1, 4]) * n_docs
    )
    counts = counts.view("<u4").astype(np.int64)
    alphabet = np.cumsum(alphabet_deltas.view("<u4")).astype(ID_TYPE)
    ids = alphabet[
        range_coder.decode(body[payload_offset:], int(counts.sum()), alphabet_size)
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return Documents(
        pa.array(np.cumsum(doc_id_deltas.view("<i8")), mask=nulls > 0), counts, ids
    )


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _iter_blocks(stream: Iterable[Documents], block_tokens: int) -> Iterator[Documents]:
    buffer = None
    for documents in stream:
        buffer = documents if buffer is None else Documents.joined([buffer, documents])
        while len(buffer.ids) >= block_tokens:
            n_docs = int(np.searchsorted(np.cumsum(buffer.counts), block_tokens)) + 1
            block, buffer = buffer.split(n_docs)
            yield block
    if buffer is not None and len(buffer.ids):
        yield buffer
