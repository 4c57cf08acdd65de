from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluebook.llm import queries
from fluebook.llm.chains import Chains
from fluebook.llm.quality import drop_low_quality, fit_line_crf, score_quality
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    generate_text,
    collect_records,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_lines(rng: Random, num_lines: int, is_clean: bool) -> str:
    """Generate lines of synthetic prose, adding symbol noise unless `is_clean` is true."""
    text = "\n".join(
        f"{generate_text(rng, rng.randint(10, 40))}." for _ in range(num_lines)
    )
    return text if is_clean else text.replace(" ", rng.choice(["### ", "!! ", " | "]))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    docs = [
        (doc_id, generate_lines(rng, 1 + doc_id % 5, doc_id % 3 > 0))
        for doc_id in range(100, 400)
    ] + generate_edge_case_rows()
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 400)]
    labels += [
        (100, 0),
        (101, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (2, 0),
        (999, 1),
        (102, 7),
    ]
    return fit_line_crf(
        create_docs_df(spark, docs), create_df(spark, LABELS_SCHEMA, labels)
    )


def test_forward_backward_matches_brute_force():
    lengths, coupling = np.array([3, 1, 6, 2]), 0.8
    unary_scores = np.random.default_rng(0).normal(0, 2, lengths.sum())
    expected_marginals, expected_agreements = [], 0.0
    for chain in np.split(unary_scores, np.cumsum(lengths))[:-1]:
        labellings = np.array(list(product([0, 1], repeat=len(chain))))
        agreements = np.array(
            [sum(a == b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ chain + coupling * agreements)
        expected_marginals.extend(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    actual = Chains(lengths).marginals(unary_scores, coupling)
    assert actual[0] == pytest.approx(expected_marginals) and actual[
        1
    ] == pytest.approx(expected_agreements)


def test_detects_low_quality_lines_and_weights_score_by_line_length(model):
    rng = Random(1)
    text = f"{generate_lines(rng, 4, True)}\n\n{generate_lines(rng, 3, False)}"
    (score,), (marginals,) = model.judge(pa.array([text]))
    assert [probability > 0.5 for probability in marginals.as_py()] == [True] * 4 + [
        False
    ] * 3
    lengths = [len(line) for line in text.split("\n") if line]
    assert score == pytest.approx(np.average(marginals.as_py(), weights=lengths))


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = generate_edge_case_rows() + [
        (20, "a short line.\n" * 20_000),
        (21, generate_lines(Random(2), 3, False)),
    ]
    docs = create_docs_df(spark, rows)
    scored = collect_records(score_quality(model, docs))
    assert len(scored) == len(rows)
    for row in scored:
        assert 0 <= row["quality_score"] <= 1
        (expected_score,), _ = model.judge(pa.array([row["text"] or ""]))
        assert row["quality_score"] == pytest.approx(expected_score)
    filtered = drop_low_quality(model, docs, 0.3)
    assert filtered.columns == docs.columns
    assert (
        filtered.count()
        == sum(row["quality_score"] >= 0.3 for row in scored)
        < len(rows)
    )


def test_handles_empty_training_and_scoring_input(spark):
    untrained_model = fit_line_crf(
        create_docs_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_records(score_quality(untrained_model, create_docs_df(spark, []))) == []
    )
    scored = score_quality(untrained_model, create_docs_df(spark, [(1, "a\nb")]))
    assert collect_sorted_rows(scored, "quality_score") == [(0.5,)]


def test_document_quality_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    held_out_rows = collect_records(
        queries.document_quality(spark, sample_dir).filter("held_out")
    )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in held_out_rows
        if row["doc_id"] in labels
    ]
    assert np.mean(is_correct) > 0.93
