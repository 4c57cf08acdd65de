from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fluebook.llm import queries
from fluebook.llm.mixing import (
    MixConfig,
    assign_copies,
    cyclic_weights,
    mix_sources,
    word_count,
)
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    generate_edge_case_rows,
    collect_records,
    with_clashing_columns,
    tokenize,
)

DOC_SIZES_SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_from_capped_sources(spark):
    docs = create_df(
        spark,
        DOC_SIZES_SCHEMA,
        [(1, "a", 10), (2, "b", 45), (3, "c", 145), (4, "d", 0)],
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5.0), ("b", 1.0), ("b", 1.0), ("c", 1.0), ("e", 9.0)],
    )
    assigned = assign_copies(
        docs, weights, col("words"), MixConfig(budget=1.5, max_repeats=2)
    )
    assert collect_sorted_rows(assigned, "source", "target") == [
        ("a", 20),
        ("b", 90),
        ("c", 190),
        ("d", 0),
    ]


def test_skewed_sources_approximate_targets_regardless_of_partitioning(
    spark, no_broadcasts
):
    rows = [
        (i, [None, "b", "c"][i % 3] if i % 2 else "hot", 5 + i % 20)
        for i in range(9000)
    ]
    docs = create_df(spark, DOC_SIZES_SCHEMA, rows)
    config = MixConfig(budget=1.2, max_repeats=3)
    weights = cyclic_weights(docs, [5, 2, 1])
    assert collect_sorted_rows(weights) == [(None, 5), ("b", 5), ("c", 2), ("hot", 1)]
    assigned = assign_copies(docs, weights, col("words"), config)
    source_totals = assigned.groupBy("source", "target").agg(
        F.sum(col("words") * col("copies"))
    )
    for _, target, total_words in collect_sorted_rows(source_totals):
        assert total_words == pytest.approx(target, rel=0.08)
    assert all(
        0 <= row["copies"] - int(row["rate"]) <= 1 for row in collect_records(assigned)
    )
    repartitioned_result = assign_copies(
        docs.repartition(7), weights, col("words"), config
    )
    assert collect_sorted_rows(repartitioned_result) == collect_sorted_rows(assigned)


def test_weights_cycle_over_sources_in_code_point_order(spark):
    names = sorted([*(f"s{i}" for i in range(300)), "Z", "é", "￿", "🙂", ""])
    docs = create_df(
        spark, "source string", [(name,) for name in [None, *names, *names]]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights = dict(collect_sorted_rows(cyclic_weights(docs, [5, 2, 1])))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert weights == {name: [5, 2, 1][i % 3] for i, name in enumerate([*names, None])}


def test_emits_edge_case_rows_unchanged_with_assigned_copy_counts(spark):
    rows = [
        (*row, ["a", None, "b"][i % 3])
        for i, row in enumerate(generate_edge_case_rows())
    ]
    rows += [(20, None, "only empty"), rows[3]]
    docs = with_clashing_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )
    mix_args = (docs, cyclic_weights(docs, [1]), word_count(), MixConfig(budget=2.5))
    assigned = collect_records(assign_copies(*mix_args))
    expected = Counter()
    for row in assigned:
        expected[row["doc_id"], row["text"], row["source"]] += row["copies"]
        word_counts = [
            len(tokenize(text)) for _, text, source in rows if source == row["source"]
        ]
        assert row["source_size"] == sum(word_counts)
    assert len(assigned) == len(rows) and expected[20, None, "only empty"] == 0
    mixed = mix_sources(*mix_args)
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed, "doc_id", "text", "source")) == expected


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, DOC_SIZES_SCHEMA, [])
    assert (
        collect_records(mix_sources(docs, cyclic_weights(docs, [1]), col("words")))
        == []
    )


def test_source_mix_query_allocates_budget_without_python_udfs(spark, sample_dir):
    mixed = queries.source_mix(spark, sample_dir)
    rows = collect_records(mixed)
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )
    assert all(row["taken"] <= 2 * row["size"] for row in rows)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()
