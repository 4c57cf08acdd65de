"""Shuffle large numbers of small numeric records by packing many into each row.

Spark's per-row overhead in time and space exceeds the cost of the record itself. Each task
therefore packs its records for one shard into a single row (a block), and Spark groups the blocks
by ``shard``.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fluebook.llm.arrays import (
    binary_array,
    get_string_bytes,
    run_start_mask,
    modulo,
    approx_argsort,
)
from fluebook.llm.tasks import prepare_executors

# Target number of records per shard, used to derive the shard count.
RECORDS_PER_SHARD = 1 << 19

Records = dict[str, np.ndarray]


class ShuffleBlockLayout:
    """Block schema and sharding for up to about ``size`` records with the given field dtypes."""

    def __init__(
        self, dtypes: Mapping[str, type], size: int, min_shards: int = 1
    ) -> None:
        self._types = dtypes
        self.shards = max(min_shards, size // RECORDS_PER_SHARD + 1)
        self.schema = pa.schema(
            {"shard": pa.int32()} | dict.fromkeys(dtypes, pa.binary())
        )

    def pack(self, hashes: np.ndarray, records: Records) -> dict:
        """Return columns with one block per shard, assigning records by hash modulo ``shards``."""
        shard_ids = modulo(hashes, self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard_ids, kind="stable")
        sizes = np.bincount(shard_ids)
        nonempty = np.flatnonzero(sizes)
        return {"shard": nonempty.astype(np.int32)} | {
            name: binary_array(
                records[name][order].astype(dtype, copy=False), sizes[nonempty]
            )
            for name, dtype in self._types.items()
        }

    def pack_rows(
        self, rows: DataFrame, func: Callable[[Records], tuple[np.ndarray, Records]]
    ) -> DataFrame:
        """Apply ``func`` to the columns of ``rows`` and pack its hashed records into blocks.

        This runs much faster within ``tasks.narrow_rows``.
        """

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                columns = {name: table[name].to_numpy() for name in table.column_names}
                yield pa.RecordBatch.from_pydict(self.pack(*func(columns)), self.schema)
                pa.default_memory_pool().release_unused()

        prepare_executors(rows.sparkSession)
        return rows.mapInArrow(pack_batches, from_arrow_schema(self.schema))

    def unpack(self, blocks: pa.RecordBatch) -> Records:
        return {
            name: get_string_bytes(blocks[name]).view(dtype)
            for name, dtype in self._types.items()
        }

    def map_shards(
        self, blocks_df: DataFrame, func: Callable[[Records], dict], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func``, which must return a dict of columns, to the records of each shard."""

        def process_shard(shard: pa.Table) -> pa.Table:
            (batch,) = shard.combine_chunks().to_batches()
            result = pa.Table.from_pydict(func(self.unpack(batch)), schema)
            pa.default_memory_pool().release_unused()
            return result

        return blocks_df.groupBy("shard").applyInArrow(
            process_shard, from_arrow_schema(schema)
        )


def sum_by(
    keys: np.ndarray, records: Records, *sum_fields: str
) -> tuple[np.ndarray, Records]:
    """Sum ``sum_fields`` by key, returning the distinct keys and one record per key.

    All other fields must be functionally dependent on the key.
    """
    order = approx_argsort(keys)
    # A stable sort is fast on nearly sorted keys.
    order = order[np.argsort(keys[order], kind="stable")]
    starts = np.flatnonzero(run_start_mask(keys[order]))
    first_idx = order[starts]
    return keys[first_idx], {
        name: (
            np.add.reduceat(values[order], starts)
            if name in sum_fields
            else values[first_idx]
        )
        for name, values in records.items()
    }


def concat_records(parts: Iterable[Records]) -> Records:
    """Concatenate one or more sets of records with the same fields."""
    parts = list(parts)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``RECORDS_PER_SHARD`` rows to avoid small blocks."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= RECORDS_PER_SHARD:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
