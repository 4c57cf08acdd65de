import math
from random import Random

import pytest

from fluebook.llm import queries
from fluebook.llm.expected import NEAREST_VECTORS_SQL
from fluebook.llm.search import quantize, top_inner_products
from tests.helpers import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.corpus import with_clashing_columns


def create_sparse_vectors_df(spark, vectors: dict):
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in vectors.items()
    ]
    return spark.createDataFrame(
        rows, "id bigint, terms array<int>, weights array<bigint>"
    )


def create_quantized_vectors_df(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return quantize(with_clashing_columns(vectors), 64)


@pytest.mark.parametrize(
    "terms, largest", [(4, 2), (200, 500), (30, 10**7), (5, 10**12)]
)
def test_blocked_and_sharded_search_matches_brute_force(spark, terms, largest):
    rng = Random(terms)
    vectors = {
        vec_id: {
            rng.randrange(terms): rng.randint(-largest, largest)
            for _ in range(vec_id % 7)
        }
        for vec_id in range(150)
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 5 == 0
    }
    expected = []
    for query_id, query in query_vectors.items():
        scores = {
            vec_id: sum(query.get(t, 0) * w for t, w in vector.items())
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:6]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    input_dfs = create_sparse_vectors_df(
        spark, query_vectors
    ), create_sparse_vectors_df(spark, vectors)
    actual = top_inner_products(
        *input_dfs, 6, skip_own_id=True, shard_rows=40, block_rows=12
    )
    assert collect_sorted_rows(actual) == expected


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf]]
    rows = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [3e38, 0.0]),
        (None, [1.0]),
    ]
    vectors = create_quantized_vectors_df(
        spark, rows + list(enumerate(invalid_embeddings, 10))
    )
    excluding_self = top_inner_products(
        vectors.filter("id IN (1, 10, 11)"), vectors, 20, skip_own_id=True
    )
    assert collect_sorted_rows(excluding_self) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 32 * 64),
        (1, 3, 3, 0),
    ]
    including_self = top_inner_products(vectors.filter("id = 1"), vectors, 3)
    assert (1, 3, 1, 32 * 32 + 1) in collect_sorted_rows(including_self)


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = create_quantized_vectors_df(spark, [(1, [1.0])])
    empty_df = create_quantized_vectors_df(spark, [])
    for query_vectors, candidates in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert (
            collect_sorted_rows(
                top_inner_products(query_vectors, candidates, 3, skip_own_id=True)
            )
            == []
        )


def test_nearest_vectors_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, NEAREST_VECTORS_SQL)
    assert_tables_equal(queries.nearest_vectors(spark, sample_dir), expected)
