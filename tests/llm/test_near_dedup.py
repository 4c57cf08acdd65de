from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from fluebook.llm import near_dedup, queries
from fluebook.llm.components import connected_components
from fluebook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fluebook.llm.sketches import SimilarityConfig, estimate_jaccard
from tests.helpers import (
    create_arrow_table,
    assert_tables_equal,
    create_df,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    generate_text,
    tokenize,
)

RESULT_SCHEMA = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"


def deduplicate_brute_force(rows, shingle_size: int, threshold_pct: int = 80):
    shingle_sets = []
    for _, text in rows:
        words = tokenize(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({hash(tuple(words[i : i + shingle_size])) for i in starts})
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if b not in components[a] and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    result = []
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, components, strict=True
    ):
        min_doc_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        result.append((doc_id, len(shingles), min_doc_id, min_doc_id == doc_id))
    return create_arrow_table(RESULT_SCHEMA, result)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_corpus(shingle_size: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows that stress near-duplicate detection.

    Includes clusters near the similarity threshold, a long chain of edits, a shared passage,
    a heavily duplicated text and very short texts.
    """
    rng = Random(shingle_size)
    base = generate_text(rng, 50 * shingle_size)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 30 * shingle_size)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(250)),
        *(f"{generate_text(rng, rng.randrange(60))} {passage}" for _ in range(150)),
        *(" ".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(120)),
        *(generate_text(rng, 100) for _ in range(50)),
        *["one text in many copies, all alike"] * 200,
        *chain,
    ]
    return list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "width, percent, block_weight", [(2, 80, 100_000), (5, 60, 3_000_000)]
)
def test_finds_all_near_duplicates(spark, no_broadcasts, width, percent, block_weight):
    rows = generate_edge_case_corpus(width)
    config = SimilarityConfig(width, percent / 100)
    actual = find_near_duplicates(
        create_docs_df(spark, rows), config, block_weight=block_weight
    )
    assert_tables_equal(actual, deduplicate_brute_force(rows, width, percent))


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    actual = find_near_duplicates(create_docs_df(spark, rows), block_weight=100_000)
    assert_tables_equal(actual, deduplicate_brute_force(rows, 5))


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Record the number of texts assigned to tiles in each step."""
    counts = []
    original_components = near_dedup._TiledLinker.components

    def components_spy(self, tiles):
        counts.append(tiles.count())
        return original_components(self, tiles)

    monkeypatch.setattr(near_dedup._TiledLinker, "components", components_spy)
    return counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, dealt):
    rng = Random(0)
    passage = generate_text(rng, 70)
    rows = [(doc_id, f"{passage} {generate_text(rng, 35)}") for doc_id in range(3000)]
    rows += [
        (doc_id + 3000, apply_random_edits(rng, text, 1)) for doc_id, text in rows[:50]
    ]
    actual = find_near_duplicates(create_docs_df(spark, rows), block_weight=100_000)
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        (doc_id, doc_id % 3000) for doc_id, _ in rows
    ]
    assert sum(dealt) < 20 * len(rows)


def test_large_clusters_need_few_tiles_per_document(spark, dealt):
    rng = Random(0)
    originals = [generate_text(rng, 100, 10**6) for _ in range(4)]
    rows = [
        (doc_id, apply_random_edits(rng, originals[doc_id % 4], 2))
        for doc_id in range(6000)
    ]
    actual = find_near_duplicates(
        create_docs_df(spark, rows), SimilarityConfig(2), block_weight=100_000
    )
    assert set(collect_sorted_rows(actual, "component_id")) == {(0,), (1,), (2,), (3,)}
    assert sum(dealt) < 6 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e f"), (3, "p q r s"), (4, "p q r s t")]
    actual = find_near_duplicates(
        create_docs_df(spark, rows), SimilarityConfig(2, longest_run=1)
    )
    assert collect_sorted_rows(actual, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    docs = create_docs_df(spark, generate_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in (None, -8, 1, 2, 3, 4, 4, 6, 7)
    ]


def test_jaccard_estimate_matches_bottom_k_definition():
    rng = Random(0)
    for _ in range(200):
        left, right = (set(rng.sample(range(30), rng.randint(1, 20))) for _ in range(2))
        union_sketch = sorted(left | right)[:8]
        padded_sketch = (sorted(right) + [2**63 - 1] * 8)[:8]
        (actual,) = estimate_jaccard(
            np.array(sorted(left)[:8]), np.array([padded_sketch]), 8
        )
        assert actual == len(left & right & set(union_sketch)) / len(union_sketch)


def test_connected_components_handles_long_chains(spark):
    nodes = Random(0).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    actual = connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
    assert dict(collect_sorted_rows(actual)) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_tables_equal(
        queries.near_duplicates(spark, sample_dir), deduplicate_brute_force(rows, 2)
    )
