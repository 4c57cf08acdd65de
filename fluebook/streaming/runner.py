"""Publish the micro-batches of a stream to a warehouse exactly once."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fluebook.sources.warehouse import StagedWrite, Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})


def publish_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[DataFrame], Sequence[StagedWrite]],
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, publishing the writes from ``stage_batch`` per batch.

    The checkpoint is stored in the warehouse. The batch ID is committed atomically with the
    batch's tables, so a batch that Spark replays after a crash is detected and not applied twice.
    """
    checkpoint_dir = f"_streams/{name}"
    last_batch_key = f"last_batch_of_{name}"
    if warehouse.mark(last_batch_key) is not None and not warehouse.folder.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"the checkpoint of {name} is gone, so its batches cannot be told apart"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.mark(last_batch_key)
        if last_batch_id is None or batch_id > last_batch_id:
            warehouse.publish(*stage_batch(batch_df), marks={last_batch_key: batch_id})
        else:
            # Spark's operator state advances only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder.path}/{checkpoint_dir}")
        .trigger(**trigger)
        .start()
    )
