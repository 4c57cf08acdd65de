from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from fluebook.functions.instants import timestamp_literal
from fluebook.jobs import history
from fluebook.queries.expected import load_expected_sql
from fluebook.sources.dataset import Dataset
from fluebook.sources.scratch import materialize
from fluebook.tables import INSTALLATION_HISTORY, INSTALLATIONS
from tests.helpers import (
    EARLIER,
    NOW,
    assert_tables_equal,
    with_failing_column,
    collect_sorted_rows,
    run_sql,
    create_stored_df,
)


def register(spark, **attributes_by_id):
    """Create an installations DataFrame from (sector, latitude) pairs keyed by ID."""
    rows = [
        (key, "Plant", "DE", *attributes, None)
        for key, attributes in attributes_by_id.items()
    ]
    return create_stored_df(spark, INSTALLATIONS, rows)


def test_only_tracked_column_changes_create_new_version(spark, warehouse):
    before_df = register(
        spark, changed=("Power", 1.0), gone=("Power", 1.0), moved=("Power", None)
    )
    after_df = register(
        spark, changed=("power", 2.0), moved=("Power", 2.0), new=("Power", 2.0)
    )
    history.init_history(warehouse, before_df)
    merged_df = history.update_history(warehouse, history.to_extract(after_df, NOW))
    columns = "installation_id", "version_no", "valid_from", "valid_to", "latitude"
    assert collect_sorted_rows(merged_df, *columns) == [
        ("changed", 1, EARLIER, NOW, 1.0),
        ("changed", 2, NOW, None, 2.0),
        ("gone", 1, EARLIER, None, 1.0),
        ("moved", 1, EARLIER, None, None),
        ("new", 1, NOW, None, 2.0),
    ]
    assert len(set(collect_sorted_rows(merged_df, "scd_id"))) == 5
    assert_tables_equal(
        history.update_history(warehouse, history.to_extract(after_df, NOW)), merged_df
    )


@pytest.mark.parametrize("order", ["0123456", "6543210", "2604153"])
def test_incremental_history_matches_full_load_in_any_order(
    spark, warehouse, folders, order
):
    extracts_df = Dataset(spark, folders["awkward"])["installation_extracts"]
    run_timestamps = collect_sorted_rows(extracts_df.select("extracted_at").distinct())
    for (run_at,) in (run_timestamps[int(index)] for index in order):
        history.update_history(
            warehouse,
            extracts_df.filter(col("extracted_at") == timestamp_literal(run_at)),
        )
    expected = run_sql(folders["awkward"], load_expected_sql("installation_versions"))
    assert_tables_equal(
        warehouse.read(INSTALLATION_HISTORY).drop("version_no"), expected
    )
    assert_tables_equal(
        history.update_history(warehouse, extracts_df).drop("version_no"), expected
    )


def test_failed_run_preserves_history_and_backdated_extract_is_inserted_in_order(
    spark, warehouse
):
    extract_df = history.to_extract(register(spark, a=("x", 1.0)), NOW)
    initial_history_df = history.update_history(warehouse, extract_df)
    changed_df = materialize(register(spark, a=("y", 1.0)))
    with pytest.raises(Exception, match="made-up task failure"):
        failing_df = history.to_extract(
            with_failing_column(changed_df, "sector"), NOW + timedelta(days=1)
        )
        history.update_history(warehouse, failing_df)
    assert_tables_equal(warehouse.read(INSTALLATION_HISTORY), initial_history_df)
    backfilled_df = history.update_history(
        warehouse, history.to_extract(changed_df, EARLIER)
    )
    assert collect_sorted_rows(
        backfilled_df, "version_no", "sector", "valid_from", "valid_to"
    ) == [
        (1, "y", EARLIER, NOW),
        (2, "x", NOW, None),
    ]
