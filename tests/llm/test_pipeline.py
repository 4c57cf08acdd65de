from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fluebook.sources.scratch import materialize
from tests.helpers import create_arrow_table, collect_sorted_rows
from tests.llm.corpus import (
    generate_edge_case_rows,
    collect_records,
    with_clashing_columns,
)
from tests.llm.test_near_dedup import deduplicate_brute_force


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = with_clashing_columns(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    stage_rows = [
        collect_sorted_rows(result, "doc_id", "text") for result in results[:-1]
    ]
    raw, filtered, exact_deduped, near_deduped, mixed = stage_rows

    assert set(filtered) < set(raw) and len(filtered) > 0.8 * len(raw)
    assert exact_deduped == sorted(
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in filtered}.items()
    )
    expected_ids = [
        row["doc_id"]
        for row in collect_records(deduplicate_brute_force(exact_deduped, 5))
        if row["kept"]
    ]
    assert [doc_id for doc_id, _ in near_deduped] == expected_ids and len(
        near_deduped
    ) < len(exact_deduped)
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    chunks = results[-1].selectExpr("inline(pieces)")
    assert collect_sorted_rows(chunks.filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = create_arrow_table(schema, [(*row, None, None, None) for row in rows])
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int", []),
        tmp_path / "labels.parquet",
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).selectExpr("inline(pieces)")
    packed_doc_ids = {row["doc_id"] for row in collect_records(chunks)}
    assert packed_doc_ids == ({None, 2, 3, 4, 6, 7, 9} if rows else set())
