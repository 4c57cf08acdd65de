import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fluebook.llm import parcels, queries, suffix_tree
from fluebook.llm.arrays import hash_words, modulo, split_words
from fluebook.llm.suffix_tree import fit_suffix_tree, score_texts
from fluebook.llm.tasks import SLICE_BYTES, narrow_rows
from tests.event_log import measured
from tests.helpers import create_arrow_table, assert_tables_equal
from tests.llm.corpus import (
    create_docs_df,
    generate_edge_case_rows,
    generate_text,
    collect_records,
    tokenize,
)

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
END_TOKEN = " "


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, max_depth, min_support, min_divergence=0.01):
        self.depth = max_depth
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for length in range(len(context) + 1):
                    self.followers[context[:length]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        min_count = max(2, min_support * self.totals[()])
        self.tree = {()} | {
            context[:length]
            for context, total in self.totals.items()
            if context
            and total >= min_count
            and self.divergence(context) >= min_divergence
            for length in range(len(context) + 1)
        }

    def events(self, text):
        tokens = [END_TOKEN, *tokenize(text), END_TOKEN]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(i - self.depth, 0) : i][::-1]), tokens[i]

    def probability(self, context, token):
        counts = self.followers[context]
        total = self.totals[context]
        if not context:
            return (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
        return (
            max(counts[token] - 1, 0)
            + len(counts) * self.probability(context[:-1], token)
        ) / total

    def divergence(self, context):
        counts = self.followers[context]
        total = self.totals[context]
        result = 0.0
        for token, count in counts.items():
            parent_prob = self.probability(context[:-1], token)
            leave_one_out_prob = (
                max(count - 2, 0) + (len(counts) - (count == 1)) * parent_prob
            ) / (total - 1)
            result += count / total * math.log(leave_one_out_prob / parent_prob)
        return result

    def row(self, doc_id, text):
        events = list(self.events(text))
        states = [
            max(
                (
                    context[:n]
                    for n in range(len(context) + 1)
                    if context[:n] in self.tree
                ),
                key=len,
            )
            for context, _ in events
        ]
        tokens = [token for _, token in events]
        return (
            doc_id,
            len(tokens),
            sum(token in self.followers[()] for token in tokens),
            sum(math.log10(self.probability((), token)) for token in tokens),
            sum(map(math.log10, map(self.probability, states, tokens))),
        )


def generate_patterned_text(rng: Random) -> str:
    phrases = ["a b c one", "x b c two", "b c three", "y c four"]
    return " ".join(
        f"{rng.choice(phrases)} {generate_text(rng, 3, 300)}" for _ in range(8)
    )


@pytest.mark.parametrize("broadcast_share", [0.0, 0.002, 2.0])
def test_scores_match_reference_for_any_broadcast_share(
    spark, monkeypatch, broadcast_share
):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", broadcast_share)
    rng = Random(0)
    train_rows = [
        (doc_id, generate_patterned_text(rng)) for doc_id in range(100, 250)
    ] + generate_edge_case_rows()[:11]
    eval_rows = [
        (doc_id, generate_patterned_text(rng)) for doc_id in range(300, 320)
    ] + generate_edge_case_rows()
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3, 0.002)
    model = fit_suffix_tree(
        create_docs_df(spark, train_rows),
        min_count=math.ceil(0.002 * reference.totals[()]),
    )
    assert Counter(row["depth"] for row in collect_records(model.contexts)) == Counter(
        len(context) for context in reference.tree if context
    )
    assert ("c", "b", "a") in reference.tree
    expected = create_arrow_table(
        SCORES_SCHEMA, [reference.row(*row) for row in eval_rows]
    )
    assert_tables_equal(score_texts(model, create_docs_df(spark, eval_rows)), expected)


@pytest.mark.parametrize("screen_cells", [1, 1 << 22])
def test_evaluates_every_repeated_context_regardless_of_prefilter_saturation(
    spark, monkeypatch, screen_cells
):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", 0.002)
    monkeypatch.setattr(suffix_tree, "_SCREEN_CELLS", screen_cells)
    rng = Random(0)
    train_rows = [
        (doc_id, generate_patterned_text(rng)) for doc_id in range(100, 250)
    ] + generate_edge_case_rows()[:12]
    eval_rows = [
        (doc_id, generate_patterned_text(rng)) for doc_id in range(300, 320)
    ] + generate_edge_case_rows()
    model = fit_suffix_tree(create_docs_df(spark, train_rows))
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3, 0)
    assert Counter(
        (row["depth"], row["total"]) for row in collect_records(model.contexts)
    ) == Counter(
        (len(context), reference.totals[context])
        for context in reference.tree
        if context
    )
    expected = create_arrow_table(
        SCORES_SCHEMA, [reference.row(*row) for row in eval_rows]
    )
    assert_tables_equal(score_texts(model, create_docs_df(spark, eval_rows)), expected)


def test_retains_rare_context_in_large_corpus(spark):
    rare_rows = [(1, "a b c one"), (2, "x b c two")]
    train_rows = rare_rows * 5 + [(3, "filler " * 200_000)]
    reference = ReferenceSuffixTree([text for _, text in train_rows], 3, 0)
    assert ("c", "b", "a") in reference.tree
    scores = score_texts(
        fit_suffix_tree(create_docs_df(spark, train_rows)),
        create_docs_df(spark, rare_rows),
    )
    assert_tables_equal(
        scores,
        create_arrow_table(SCORES_SCHEMA, [reference.row(*row) for row in rare_rows]),
    )


def test_scores_do_not_depend_on_shards_or_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", 0.002)
    monkeypatch.setattr(parcels, "RECORDS_PER_SHARD", 50)
    session, rng = spark.newSession(), Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [(doc_id, generate_patterned_text(rng)) for doc_id in range(100)]
    reference = ReferenceSuffixTree([text for _, text in rows[:80]], 3, 0)
    scores = score_texts(
        fit_suffix_tree(create_docs_df(session, rows[:80])),
        create_docs_df(session, rows),
    )
    assert_tables_equal(
        scores, create_arrow_table(SCORES_SCHEMA, [reference.row(*row) for row in rows])
    )


def test_avoids_per_token_shuffle_and_cleans_up_intermediate_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", 2.0)
    session = spark.newSession()
    rng = Random(0)
    scratch_dir = tmp_path / "scratch"
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(scratch_dir))
    words = [f"w{i}" for i in range(8)]
    docs = create_docs_df(
        session,
        [(doc_id, " ".join(rng.choices(words, k=5000))) for doc_id in range(40)],
    )
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in block_manager.localDirsString()
            for file in Path(root).glob("*/shuffle*")
        }

    files_before = list_shuffle_files()
    with measured(session, tmp_path) as metrics:
        model = fit_suffix_tree(docs)
        model_dirs = {
            Path(file).parent.parent.name for file in model.grams.inputFiles()
        }
        model_dirs |= {
            Path(file).parent.parent.name for file in model.contexts.inputFiles()
        }
        other_files = [
            f
            for f in scratch_dir.rglob("*.parquet")
            if f.parent.parent.name not in model_dirs
        ]
        scores = score_texts(model, docs)
        leftover_shuffle_bytes = sum(
            file.stat().st_size for file in list_shuffle_files() - files_before
        )
        assert (
            sum(row["n_known"] for row in collect_records(scores)) == model.train_tokens
        )
    assert sum(map(sum, metrics.shuffled_rows.values())) < model.train_tokens / 2
    assert (
        sum(pq.read_metadata(file).num_rows for file in other_files)
        <= model.vocabulary_size
    )
    assert leftover_shuffle_bytes < model.train_tokens


def test_scoring_tokenizes_each_text_once_and_avoids_per_ngram_shuffle(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_tree, "_BROADCAST_SHARE", 2.0)
    rng = Random(0)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(10)] * 4
    rows = list(enumerate(texts))
    reference = ReferenceSuffixTree(texts, 3, 0)
    docs = create_docs_df(spark, rows)
    model = fit_suffix_tree(docs)
    tokenized_count = spark.sparkContext.accumulator(0)
    original_map_slices = suffix_tree.map_slices

    def map_slices_spy(df, func, schema):
        def count_and_apply(batch):
            tokenized_count.add(len(batch))
            return func(batch)

        return original_map_slices(df, count_and_apply, schema)

    monkeypatch.setattr(suffix_tree, "map_slices", map_slices_spy)
    with measured(spark, tmp_path) as metrics:
        scores = score_texts(model, docs).toArrow()
    assert_tables_equal(
        scores, create_arrow_table(SCORES_SCHEMA, [reference.row(*row) for row in rows])
    )
    assert tokenized_count.value == len(rows)
    assert sum(map(sum, metrics.shuffled_rows.values())) < model.grams.count() / 4


def test_narrow_rows_limits_batch_size_and_restores_session_config(spark):
    session = spark.newSession()
    prefix = "spark.sql.execution.arrow"
    session.conf.set(f"{prefix}.maxBytesPerBatch", "1000")

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with narrow_rows(session):
        batch_sizes = (
            session.range(500_000, numPartitions=1)
            .mapInArrow(get_batch_sizes, "size bigint")
            .collect()
        )
    assert 10_000 < max(size for (size,) in batch_sizes) <= SLICE_BYTES
    assert session.conf.get(f"{prefix}.maxBytesPerBatch") == "1000"
    assert session.conf.get(f"{prefix}.maxRecordsPerBatch", None) is None


@pytest.mark.parametrize("size", [0, 1, 1024, 5000])
def test_sum_by_and_modulo_are_exact_for_adjacent_int64_keys(size):
    adjacent_keys = [
        start + step for start in (-(2**63), -4, 2**40, 2**63 - 8) for step in range(8)
    ]
    keys = np.array(Random(0).choices(adjacent_keys, k=size), np.int64)
    distinct_keys, sums = parcels.sum_by(keys, {"count": np.ones_like(keys)}, "count")
    assert list(zip(distinct_keys, sums["count"], strict=True)) == sorted(
        Counter(keys).items()
    )
    assert modulo(keys, 177).tolist() == [key % 177 for key in keys.tolist()]


def test_word_hashes_are_consistent_and_do_not_collide_across_lengths():
    words = [
        "x" * size + suffix
        for size in range(80)
        for suffix in ("a", "b", "\0", "\x1f", "é")
    ]
    texts = pa.array(
        ["left out", " ".join(words), "", "\t\n", "\x0b\x0c\r".join(words), "a"]
    )[1:]
    (hashes, counts), tokenized = hash_words(texts), split_words(texts)
    assert counts.tolist() == tokenized.counts.tolist()
    assert (
        len(set(zip(hashes, tokenized.codes, strict=True)))
        == len(set(hashes))
        == len(words)
    )


def test_reference_probabilities_sum_to_one_for_every_context():
    rng = Random(0)
    reference = ReferenceSuffixTree(
        [generate_patterned_text(rng) for _ in range(50)], 3, 0.002
    )
    for context in reference.tree:
        tokens = [*reference.followers[()], "unseen"]
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_prunes_uninformative_contexts(spark):
    rng = Random(0)
    rows = [(doc_id, " ".join(rng.choices("abcd", k=5000))) for doc_id in range(20)]
    model = fit_suffix_tree(
        create_docs_df(spark, rows), min_count=math.ceil(0.001 * 20 * 5001)
    )
    assert model.contexts.count() == 0


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_suffix_tree(create_docs_df(spark, []))
    assert collect_records(score_texts(model, create_docs_df(spark, []))) == []
    expected = create_arrow_table(SCORES_SCHEMA, [(1, 3, 0, 0.0, 0.0)])
    assert_tables_equal(
        score_texts(model, create_docs_df(spark, [(1, "two words")])), expected
    )


def test_scores_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    docs = collect_records(pq.read_table(f"{sample_dir}/documents.parquet"))
    held_out_ids = {
        doc["doc_id"] for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1
    }
    unigram_model = ReferenceSuffixTree(
        [doc["text"] for doc in docs if doc["doc_id"] not in held_out_ids], 0, 1
    )
    scores = queries.suffix_tree_scores(spark, sample_dir).toArrow()
    expected = create_arrow_table(
        SCORES_SCHEMA, [unigram_model.row(doc["doc_id"], doc["text"]) for doc in docs]
    )
    assert_tables_equal(
        scores.select(expected.column_names[:4]), expected.drop("score")
    )
    held_out_rows = [row for row in collect_records(scores) if row["held_out"]]
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert {row["train_tokens"] for row in held_out_rows} == {unigram_model.totals[()]}
    assert sum(row["score"] > row["base_score"] for row in held_out_rows) > 0.8 * len(
        held_out_rows
    )
