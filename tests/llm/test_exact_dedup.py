from random import Random

import duckdb
import pyarrow as pa
import pytest

from fluebook.llm import queries
from fluebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from fluebook.llm.expected import EXACT_DUPLICATES_SQL
from tests.helpers import (
    create_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpus import DOCS_SCHEMA, create_docs_df, generate_edge_case_rows


def deduplicate_with_duckdb(rows) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", create_arrow_table(DOCS_SCHEMA, rows))
        return pa.table(connection.sql(EXACT_DUPLICATES_SQL))


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_tables_equal(
        find_exact_duplicates(create_docs_df(spark, rows)),
        deduplicate_with_duckdb(rows),
    )


def test_distinguishes_texts_sharing_skewed_blocks_at_every_level(spark, no_broadcasts):
    rng = Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(10))) for _ in range(1200)]
    rows = list(enumerate(texts + ["aaaaaaaaaaa"] * 600)) + [(7, "ab" * 5)] * 3
    assert_tables_equal(
        find_exact_duplicates(create_docs_df(spark, rows), block_bytes=2),
        deduplicate_with_duckdb(rows),
    )


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_docs_df(spark, generate_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs_df, block_bytes=100_000)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, 2, 3, 4, 4, 5, 6, 7, 9, 2**62)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, EXACT_DUPLICATES_SQL)
    assert_tables_equal(queries.exact_duplicates(spark, sample_dir), expected)
