"""Streaming job that detects changes between extracts of the installation register."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fluebook.operators.history import attribute_changes
from fluebook.sources.buckets import BatchScope, bucketed_table, with_bucket
from fluebook.sources.upserts import UpsertTable
from fluebook.sources.warehouse import StagedWrite, Warehouse
from fluebook.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, publish_stream

_TRACKED_COLUMNS = ["name", "country_code", "sector"]
_EXTRACT_KEY_COLUMNS = {"installation_id": "string", "extracted_at": "timestamp"}

SEEN_EXTRACTS = UpsertTable(
    bucketed_table(
        "state",
        "seen_extracts",
        {**_EXTRACT_KEY_COLUMNS, **dict.fromkeys(_TRACKED_COLUMNS, "string")},
        _EXTRACT_KEY_COLUMNS,
    ),
    lambda extracts: extracts.distinct(),
)

REGISTER_CHANGES = bucketed_table(
    "mart",
    "mart_register_changes",
    {
        **_EXTRACT_KEY_COLUMNS,
        "attribute": "string",
        "previous_extracted_at": "timestamp",
        "old_value": "string",
        "new_value": "string",
    },
    key=(*_EXTRACT_KEY_COLUMNS, "attribute"),
)


def watch_register(
    extracts: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain ``REGISTER_CHANGES``: name, country and sector changes between consecutive extracts.

    A late extract can fall between two others, changing the baseline for the later one. So the
    full change history is recomputed for every installation in the batch.
    """

    def stage_batch(batch_df: DataFrame) -> list[StagedWrite]:
        writes = SEEN_EXTRACTS.stage(warehouse, with_bucket(warehouse, batch_df))
        scope = BatchScope(warehouse, ["installation_id"], writes[0])
        if not scope.buckets:
            return []
        history_df = scope.read(SEEN_EXTRACTS.table).unionByName(writes[0].rows)
        changes_df = attribute_changes(
            history_df, "installation_id", _TRACKED_COLUMNS, "extracted_at"
        )
        return [*writes, scope.stage(REGISTER_CHANGES, changes_df)]

    return publish_stream(extracts, warehouse, "watch_register", stage_batch, trigger)
