"""Score texts with a word-level probabilistic suffix tree.

Tokens are the ASCII-lowercased words of a text plus an end token, which also serves as the context
of the first word. Tokens and n-grams are identified by 64-bit hashes.

The root (unigram) probability of a token with count ``c`` is ``(c + 0.5) / (N + 0.5 * (V + 1))``.
Each level extends the context by one preceding word. A context is a candidate if it occurs at least
``min_count`` times, regardless of corpus size. Its next-token distribution is smoothed by absolute
discounting: one count per token is redistributed according to its parent, the context without its
first word. A context is retained if it diverges from its parent or is a suffix of a longer context
that does. Each token is scored using the longest retained suffix of its history.

Contexts and their counts grow with the corpus, so they stay in DataFrames. To bound the broadcast
size, scoring broadcasts only n-grams with a relative frequency of at least ``_BROADCAST_SHARE`` and
looks up the rest by shard. Token-level records are packed into blocks for shuffling.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    ln,
    log10,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fluebook.llm.arrays import (
    binary_array,
    chain_hash,
    run_start_mask,
    hash_words,
    modulo,
    concat_ranges,
    approx_argsort,
    row_numbers,
)
from fluebook.llm.parcels import ShuffleBlockLayout, Records, concat_records, sum_by
from fluebook.llm.rows import repeat_rows, text_or_empty
from fluebook.llm.tasks import map_slices, narrow_rows
from fluebook.operators.combining import union_by_name
from fluebook.sources.scratch import (
    Materializer,
    materialize,
    shuffles_released,
    working_tables,
)

_END_TOKEN_HASH = 0x5EED_0E0D_5EED_0E0D
_ROOT = 0
_BROADCAST_SHARE = 2e-7
_SCREEN_CELLS = 1 << 22
_GRAMS_PER_CELL = 4
_SHARDS_PER_TASK = 2
# Scoring runs in enough passes to cap on-disk shuffle data at this many n-grams per token.
_LOOKUPS_PER_TOKEN = 0.4
# Estimate used to size passes and shards before tokenization. Does not affect results.
_BYTES_PER_TOKEN = 6
# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18

_TOKEN_COUNTS_SCHEMA = pa.schema({"gram": pa.int64(), "count": pa.int64()})
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("gram", "context", "suffix", "count"), pa.int64())
)
_CONTEXTS_SCHEMA = pa.schema(
    dict.fromkeys(("context", "parent", "depth", "total", "distinct"), pa.int64())
    | {"divergence": pa.float64()}
)
# A handle is a hash of a row's id and text, used as the grouping key for its partial scores.
_LOOKUP_DTYPES = {"gram": np.int64, "handle": np.int64}
_WEIGHT_DTYPES = {
    "gram": np.int64,
    "n_known": np.int8,
    "base_score": np.float64,
    "score": np.float64,
}
_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "base_score": np.float64,
    "score": np.float64,
}
_PARTIAL_SCORE_DTYPES = {"handle": np.int64} | _SUM_DTYPES
_PARTIAL_SCORE_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(dtype) for name, dtype in _PARTIAL_SCORE_DTYPES.items()}
)
# Block kinds in the order a shard reads them: weights, lookup requests, partial scores.
_WEIGHTS, _QUESTIONS, _ANSWERED = range(3)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model.

    ``contexts`` has one row per retained non-root context, with its ``depth``, ``total`` count,
    number of ``distinct`` successors and ``divergence``. ``grams`` holds the ``weight`` that each
    occurrence of an n-gram contributes to a text's log10 probability. Unigrams also have a
    ``base_weight``, their contribution under the unigram model.
    """

    contexts: DataFrame
    grams: DataFrame
    max_depth: int
    train_tokens: int
    vocabulary_size: int


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    *,
    max_depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 0.01,
) -> SuffixTree:
    """Fit a suffix tree on all rows, with one pass over the texts per level.

    ``min_divergence`` is the minimum Kullback-Leibler divergence of a context from its parent, in
    nats. Divergence is a leave-one-out estimate, to avoid fitting noise. This requires two
    occurrences, so the default ``min_count`` admits every testable context.
    A null or empty text consists of just the end token, and duplicate rows are all counted. If the
    input is empty, the model assigns probability 1 to every token.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with shuffles_released(spark), ExitStack() as stack:
        root = _count_tokens(texts)
        n_tokens, vocab_size = root.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        prob = (col("count") + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))
        entries = root.withColumns(
            {"suffix": lit(_ROOT).cast("bigint"), "probability": prob}
        )

        # Leave-one-out and discounting each remove one count, reducing a count of two to zero.
        # Positive divergence therefore requires a successor that occurs at least three times.
        min_repeats = 3 if min_divergence > 0 else 2
        levels = []
        for depth in range(1, max_depth + 1):
            level_stack = stack.enter_context(ExitStack())
            store_level = level_stack.enter_context(working_tables(spark))
            candidates = entries.where(col("count") >= max(min_count, min_repeats))
            with working_tables(spark) as store_temp:
                counts = _count_successors(
                    texts, candidates, entries, depth, n_tokens, store_temp
                )
                context_stats = store_temp(_sizes(counts, candidates, min_repeats))
                entries = _smooth(counts, context_stats, entries, store_level)
            levels.append((depth, entries, level_stack))

        contexts = [spark.createDataFrame(_CONTEXTS_SCHEMA.empty_table())]
        grams = []
        for depth, entries, level_stack in reversed(levels):
            children = contexts[-1]
            with level_stack:
                retained = _prune_contexts(
                    _compute_divergences(entries), children, min_divergence
                )
                successors = entries.join(retained, "context", "left_semi")
                grams.append(
                    _weights(
                        _compute_weight_terms(successors, "gram", "count", "gain"),
                        children,
                    )
                )
            contexts.append(retained.withColumn("depth", lit(depth)))
        gain = log10(2 * col("count") + 1)
        unigrams = root.withColumns({"weight": gain, "base_weight": gain})
        grams.append(_weights(unigrams, contexts[-1]))
    return SuffixTree(
        union_by_name(contexts), union_by_name(grams), max_depth, n_tokens, vocab_size
    )


def score_texts(
    model: SuffixTree, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full, untruncated text, and ``base_score`` is the same
    under the unigram model. ``n_known`` counts in-vocabulary tokens. A null or empty text consists
    of just the end token. Duplicate rows and rows with null or duplicate ids each get their own
    result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    doc_id = col(id_col).cast("bigint").alias("doc_id")
    texts = docs.select(doc_id, text_or_empty(text_col).alias("text"))
    texts = texts.withColumn("handle", xxhash64(isnull("doc_id"), "doc_id", "text"))
    is_common = col("count") >= _BROADCAST_SHARE * model.train_tokens
    common, rare = (
        _adds(model.grams.where(condition)) for condition in (is_common, ~is_common)
    )
    oov_log_prob = math.log10(
        0.5 / (model.train_tokens + 0.5 * (model.vocabulary_size + 1))
    )

    with shuffles_released(spark), working_tables(spark) as store_temp:
        doc_index = materialize(
            texts.select("handle", "doc_id", octet_length("text").alias("size"))
        )
        est_tokens = math.ceil(
            doc_index.agg(F.sum(col("size") / _BYTES_PER_TOKEN + 1)).first()[0] or 0
        )
        rare_filter = _Screen(rare)
        est_lookups = est_tokens * _estimate_lookups_per_token(
            model, is_common, rare_filter
        )
        n_passes = (
            math.ceil(
                est_lookups
                / (_LOOKUPS_PER_TOKEN * max(est_tokens, model.train_tokens, 1))
            )
            or 1
        )
        n_shards = _SHARDS_PER_TASK * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        weight_layout, lookup_layout = (
            ShuffleBlockLayout(dtypes, rare_filter.count, n_shards)
            for dtypes in (_WEIGHT_DTYPES, _LOOKUP_DTYPES)
        )
        score_layout = ShuffleBlockLayout(_PARTIAL_SCORE_DTYPES, est_tokens // n_passes)
        union_schema = pa.unify_schemas(
            [lookup_layout.schema, score_layout.schema, pa.schema({"kind": pa.int8()})]
        )

        common_weights = common.toArrow()
        common_weights = _Weights(
            {name: common_weights[name].to_numpy() for name in _WEIGHT_DTYPES}
        )
        scorer = spark.sparkContext.broadcast(
            _Scorer(common_weights, rare_filter, oov_log_prob, model.max_depth)
        )

        def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            sums, lookups = scorer.value.score(batch)
            for kind, packed in (
                (_QUESTIONS, lookup_layout.pack(lookups["gram"], lookups)),
                (_ANSWERED, score_layout.pack(sums["handle"], sums)),
            ):
                kinds = np.full(len(packed["shard"]), kind, np.int8)
                null_columns = dict.fromkeys(
                    union_schema.names, pa.nulls(len(kinds), pa.binary())
                )
                yield null_columns | packed | {"kind": kinds}

        with narrow_rows(spark):
            rare = store_temp(
                weight_layout.pack_rows(rare, lambda grams: (grams["gram"], grams))
            )
        scored = []
        for pass_id in range(n_passes):
            pass_texts = texts.where(pmod("handle", lit(n_passes)) == pass_id)
            blocks = union_by_name(
                [
                    map_slices(pass_texts, score_batch, union_schema),
                    rare.withColumn("kind", lit(_WEIGHTS)),
                ]
            )
            partial_scores = _look_up(
                blocks, weight_layout, lookup_layout, score_layout
            )
            scored.append(
                materialize(
                    score_layout.map_shards(
                        partial_scores, _sum_partial_scores, _PARTIAL_SCORE_SCHEMA
                    )
                )
            )
        scorer.destroy()

    sums = (F.sum(name).alias(name) for name in _SUM_DTYPES)
    totals = (
        union_by_name([doc_index, *scored])
        .groupBy("handle")
        .agg(F.max("doc_id").alias("doc_id"), F.count("size").alias("copies"), *sums)
    )
    return repeat_rows(totals, "copies", "copy").selectExpr(
        "doc_id",
        "n_tokens div copies AS n_tokens",
        "n_known div copies AS n_known",
        "base_score / copies AS base_score",
        "score / copies AS score",
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes = [_Tokens.of(chunk["text"]).hashes for chunk in _pieces(batch)]
        grams, counts = np.unique(np.concatenate(hashes), return_counts=True)
        yield {"gram": grams, "count": counts}

    partial_counts = map_slices(texts, count_batch, _TOKEN_COUNTS_SCHEMA)
    return materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )


def _count_successors(
    texts: DataFrame,
    candidates: DataFrame,
    parent_entries: DataFrame,
    depth: int,
    n_tokens: int,
    store: Materializer,
) -> DataFrame:
    """Count the (context, next token) n-grams at ``depth``, keeping those seen more than once.

    ``context`` is the n-gram without its last token and must be in ``candidates``. ``suffix`` is
    the n-gram without its first token and must be in ``parent_entries``. Singletons need no entry
    because discounting moves their only count to the parent.
    """
    # The root contains every token, so depth 1 needs no suffix filter.
    filters = _Screen(candidates), _Screen(parent_entries) if depth > 1 else None
    filters = texts.sparkSession.sparkContext.broadcast(filters)
    layout = ShuffleBlockLayout(
        {"context": np.int64, "suffix": np.int64, "count": np.int32}, n_tokens
    )

    def filter_grams(tokens: _Tokens) -> Records:
        *_, (lower_order, _), (grams, in_bounds) = tokens.grams(depth)
        context_filter, suffix_filter = filters.value
        idx = np.flatnonzero(
            in_bounds & np.roll(context_filter.may_hold(lower_order), 1)
        )
        if suffix_filter:
            idx = idx.compress(suffix_filter.may_hold(lower_order[idx]))
        return {
            "gram": grams[idx],
            "context": lower_order[idx - 1],
            "suffix": lower_order[idx],
        }

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        occurrences = concat_records(
            filter_grams(_Tokens.of(chunk["text"])) for chunk in _pieces(batch)
        )
        # Clustering by context improves shuffle compression. The few duplicate n-grams that the
        # approximate sort leaves non-adjacent are merged after the shuffle.
        order = approx_argsort(
            occurrences["context"] ^ (occurrences["gram"] & ((1 << 42) - 1))
        )
        starts = np.flatnonzero(run_start_mask(occurrences["gram"][order]))
        first_idx = order[starts]
        counts = np.diff(starts, append=len(order))
        partial_counts = {
            name: values[first_idx] for name, values in occurrences.items()
        } | {"count": counts}
        yield layout.pack(partial_counts["gram"], partial_counts)

    def merge_counts(partial_counts: Records) -> Records:
        grams, sums = sum_by(
            chain_hash(partial_counts["context"], partial_counts["suffix"]),
            partial_counts,
            "count",
        )
        repeated = np.flatnonzero(sums["count"] > 1)
        return {
            name: values[repeated] for name, values in (sums | {"gram": grams}).items()
        }

    counts = store(
        layout.map_shards(
            map_slices(texts, count_batch, layout.schema), merge_counts, _COUNTS_SCHEMA
        )
    )
    filters.destroy()
    return counts


def _sizes(counts: DataFrame, candidates: DataFrame, min_repeats: int) -> DataFrame:
    """Return ``total`` and ``distinct`` for candidates with a successor count >= ``min_repeats``."""
    contexts = candidates.selectExpr(
        "gram AS context", "suffix AS parent", "count AS total"
    )
    return (
        counts.groupBy("context")
        .agg(F.sum(col("count") - 1).alias("kept"), F.max("count").alias("most"))
        .where(col("most") >= min_repeats)
        .join(contexts, "context")
        .select(
            "context", "parent", "total", (col("total") - col("kept")).alias("distinct")
        )
    )


def _smooth(
    counts: DataFrame,
    context_stats: DataFrame,
    parent_entries: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Compute one level's smoothed probabilities and gains for contexts in ``context_stats``."""
    parent_probs = parent_entries.selectExpr(
        "gram AS suffix", "probability AS inherited"
    )
    # Join on context last to co-locate its rows, which makes storing and grouping them cheap.
    entries = store(counts.join(parent_probs, "suffix").join(context_stats, "context"))

    backoff_count = col("distinct") * col("inherited")
    smoothed = col("count") - 1 + backoff_count
    gain = log10(smoothed / backoff_count)
    return entries.withColumns({"probability": smoothed / col("total"), "gain": gain})


def _compute_divergences(entries: DataFrame) -> DataFrame:
    """Return one row per context in a level, with its ``divergence`` from its parent."""
    count = col("count")
    total = col("total")
    distinct = col("distinct")
    leave_one_out_ratio = ((count - 2) / col("inherited") + distinct) / (total - 1)
    n_singletons = total - F.sum(count)
    singleton_term = when(
        n_singletons > 0, n_singletons * ln((distinct - 1) / (total - 1))
    ).otherwise(0)
    divergence = (F.sum(count * ln(leave_one_out_ratio)) + singleton_term) / total
    contexts = entries.groupBy("context", "parent", "total", "distinct")
    return contexts.agg(divergence.alias("divergence"))


def _prune_contexts(
    contexts: DataFrame, children: DataFrame, min_divergence: float
) -> DataFrame:
    """Keep the contexts in a level that reach ``min_divergence`` or have a retained child."""
    parents = children.groupBy(col("parent").alias("context")).agg(
        F.count("*").alias("children")
    )
    is_retained = (col("divergence") >= min_divergence) | col("children").isNotNull()
    return materialize(
        contexts.join(parents, "context", "left").where(is_retained).drop("children")
    )


def _compute_weight_terms(
    rows: DataFrame, gram: str, count: str, weight: str
) -> DataFrame:
    """Select n-gram weight terms that do not affect the unigram score (null ``base_weight``)."""
    terms = rows.select(gram, count, weight, lit(None).cast("double"))
    return terms.toDF("gram", "count", "weight", "base_weight")


def _weights(terms: DataFrame, contexts: DataFrame) -> DataFrame:
    """Sum ``terms`` and the backoff weights of ``contexts`` for the n-grams of one order."""
    if contexts.isEmpty():
        return materialize(terms)
    backoff = contexts.withColumn("left_over", log10(col("distinct") / col("total")))
    terms = terms.unionByName(
        _compute_weight_terms(backoff, "context", "total", "left_over")
    )
    sums = (F.sum(name).alias(name) for name in ("weight", "base_weight"))
    return materialize(terms.groupBy("gram").agg(F.max("count").alias("count"), *sums))


def _adds(grams: DataFrame) -> DataFrame:
    """Return each n-gram's per-occurrence contribution to a text's totals."""
    return grams.select(
        "gram",
        isnotnull("base_weight").cast("tinyint").alias("n_known"),
        coalesce("base_weight", lit(0.0)).alias("base_score"),
        col("weight").alias("score"),
    )


def _estimate_lookups_per_token(
    model: SuffixTree, is_common: Column, rare_filter: "_Screen"
) -> float:
    """Estimate n-gram lookups per token, assuming the texts resemble the training data."""
    occurrences = model.grams.agg(F.sum("count"), F.sum(when(~is_common, col("count"))))
    hit_rate, rare_hit_rate = (
        (n or 0) / max(model.train_tokens, 1) for n in occurrences.first()
    )
    return rare_hit_rate + rare_filter.false_share() * (model.max_depth + 1 - hit_rate)


def _look_up(
    blocks: DataFrame,
    weights: ShuffleBlockLayout,
    lookups: ShuffleBlockLayout,
    answers: ShuffleBlockLayout,
) -> DataFrame:
    """Resolve lookup requests into partial score blocks, passing existing score blocks through.

    Each task loads one shard of weights at a time and streams the requests against it, so memory
    use does not depend on how often an n-gram is requested.
    """

    def iter_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            shard = batch["shard"].to_numpy()
            kind = batch["kind"].to_numpy()
            starts = np.flatnonzero(run_start_mask(shard) | run_start_mask(kind))
            for start, end in pairwise([*starts, len(batch)]):
                yield (shard[start], kind[start]), batch[start:end]

    def resolve_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_weights = {}
        for (shard, kind), run in groupby(iter_runs(batches), itemgetter(0)):
            if kind == _WEIGHTS:
                weight_blocks = pa.concat_batches([rows for _, rows in run])
                shard_weights = {shard: _Weights(weights.unpack(weight_blocks))}
            elif kind == _ANSWERED:
                yield from (rows.select(answers.schema.names) for _, rows in run)
            elif shard in shard_weights:
                for _, rows in run:
                    requests = lookups.unpack(rows)
                    found, contributions = shard_weights[shard].find(requests["gram"])
                    sums = _sum_runs(requests["handle"].compress(found), contributions)
                    packed = answers.pack(sums["handle"], sums)
                    yield pa.RecordBatch.from_pydict(packed, answers.schema)
            pa.default_memory_pool().release_unused()

    return (
        blocks.repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(resolve_lookups, from_arrow_schema(answers.schema))
    )


def _sum_runs(handles: np.ndarray, contributions: Records) -> Records:
    """Sum contributions per run of equal handles. A text's lookups are contiguous in a block."""
    starts = np.flatnonzero(run_start_mask(handles))
    sums = {
        name: np.add.reduceat(contributions[name], starts, dtype=_SUM_DTYPES[name])
        for name in contributions
    }
    return sums | {"handle": handles[starts], "n_tokens": np.zeros_like(starts)}


def _sum_partial_scores(answers: Records) -> Records:
    return sum_by(answers["handle"], answers, *_SUM_DTYPES)[1]


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into consecutive chunks averaging ``_CHUNK_BYTES``."""
    step = len(batch) * _CHUNK_BYTES // batch.nbytes + 1
    return (batch[start : start + step] for start in range(0, len(batch), step))


class _Tokens(NamedTuple):
    """Flattened token ``hashes``, where ``counts[i]`` is the number of tokens in text ``i``."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words, counts = hash_words(pc.ascii_lower(texts))
        return cls(np.insert(words, np.cumsum(counts), _END_TOKEN_HASH), counts + 1)

    def grams(self, max_depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth from 0, yield the n-gram ending at each token and a within-text mask."""
        positions = concat_ranges(np.zeros_like(self.counts), self.counts)
        grams = self.hashes
        for depth in range(max_depth + 1):
            if depth:
                # Each text follows the previous text's end token; the first wraps to the last.
                grams = chain_hash(np.roll(grams, 1), grams)
            yield grams, positions >= depth - 1


class _Screen:
    """A Bloom filter over a table's n-grams, used to drop most unmatched rows before a join.

    There are no false negatives. The filter size is capped, so very large tables produce more
    false positives, which costs time but does not affect results.
    """

    _BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18
    _STRIPES = pa.schema({"first": pa.int32(), "cells": pa.binary()})

    def __init__(self, table: DataFrame) -> None:
        self.count = table.count()
        size = min(_SCREEN_CELLS, self.count // _GRAMS_PER_CELL + 1)
        layout = ShuffleBlockLayout({"cell": np.int32, "mask": np.int64}, self.count)
        stride = layout.shards

        def key_by_cell(grams: Records) -> tuple[np.ndarray, Records]:
            cells, masks = _Screen._bits(grams["gram"], size)
            return cells, {"cell": cells, "mask": masks}

        def build_stripe(bits: Records) -> dict:
            offset = bits["cell"][0] % stride
            cells = np.zeros(len(range(offset, size, stride)), np.int64)
            np.bitwise_or.at(cells, bits["cell"] // stride, bits["mask"])
            return {"first": [offset], "cells": binary_array(cells, [len(cells)])}

        blocks = layout.pack_rows(table.select("gram"), key_by_cell)
        with narrow_rows(table.sparkSession):
            stripes = layout.map_shards(blocks, build_stripe, self._STRIPES).collect()
        self._cells = np.zeros(size, np.int64)
        for offset, cells in stripes:
            self._cells[offset::stride] = np.frombuffer(cells, np.int64)

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        cells, masks = self._bits(grams, len(self._cells))
        return self._cells[cells] & masks == masks

    def false_share(self) -> float:
        """Estimate the false positive rate."""
        seeds = np.arange(1 << 16)
        return float(self.may_hold(chain_hash(seeds, seeds)).mean())

    @classmethod
    def _bits(cls, grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        masks = reduce(
            np.bitwise_or, (1 << ((grams >> shift) & 63) for shift in cls._BIT_SHIFTS)
        )
        return modulo(grams >> cls._CELL_SHIFT, size), masks


class _Weights:
    """An in-memory lookup table for a subset of a model's ``grams``."""

    def __init__(self, grams: Records) -> None:
        contributions = {
            name: values for name, values in grams.items() if name != "gram"
        }
        # N-grams of different orders are stored separately, so the same hash can appear twice.
        hashes, self._adds = sum_by(grams["gram"], contributions, *contributions)
        self._adds["n_known"] = self._adds["n_known"] > 0
        self._grams = pd.Index(hashes)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, Records]:
        """Return a mask of the n-grams found and the score contributions of each match."""
        rows = self._grams.get_indexer(grams)
        found = rows >= 0
        rows = rows.compress(found)
        return found, {name: values[rows] for name, values in self._adds.items()}


class _Scorer:
    """Computes partial scores from the broadcast weights and lists the n-grams left to look up.

    A token's log probability given its longest context is a sum along the path from the root.
    Each context adds its log backoff weight and the token's gain over a token unseen in that
    context. The backoff is included in the context's weight, and the gain in the weight of the
    n-gram formed by the context and the token.
    """

    def __init__(
        self,
        common_weights: _Weights,
        rare_filter: _Screen,
        oov_log_prob: float,
        max_depth: int,
    ) -> None:
        self._common = common_weights
        self._rare = rare_filter
        self._unseen = oov_log_prob
        self._max_depth = max_depth

    def score(self, batch: pa.RecordBatch) -> tuple[Records, Records]:
        """Return per-text totals excluding rare n-grams, and lookup requests grouped by text."""
        sums, lookups = zip(*map(self._score_piece, _pieces(batch)), strict=True)
        return concat_records(sums), concat_records(lookups)

    def _score_piece(self, chunk: pa.RecordBatch) -> tuple[Records, Records]:
        tokens = _Tokens.of(chunk["text"])
        handles = chunk["handle"].to_numpy()
        sums = {
            "handle": handles,
            "n_tokens": tokens.counts,
            "n_known": np.zeros_like(handles),
        }
        sums |= {name: tokens.counts * self._unseen for name in ("base_score", "score")}
        token_to_text = row_numbers(tokens.counts)
        lookups = []
        for common_idx, contributions, lookup_idx, grams in self._walk(tokens):
            text_idx = token_to_text[common_idx]
            for name, values in contributions.items():
                sums[name] += np.bincount(text_idx, values, len(chunk)).astype(
                    _SUM_DTYPES[name]
                )
            lookups.append((token_to_text[lookup_idx], grams))
        text_idx, grams = map(np.concatenate, zip(*lookups, strict=True))
        order = np.argsort(text_idx, kind="stable")
        return sums, {"gram": grams[order], "handle": handles[text_idx[order]]}

    def _walk(self, tokens: _Tokens) -> Iterator[tuple]:
        """Yield (common n-gram indices, contributions, lookup indices, lookup n-grams) per depth."""
        active = np.ones(len(tokens.hashes), bool)
        for grams, in_bounds in tokens.grams(self._max_depth):
            idx = np.flatnonzero(active & in_bounds)
            found, contributions = self._common.find(grams[idx])
            unmatched_idx = idx.compress(~found)
            maybe_rare = self._rare.may_hold(grams[unmatched_idx])
            lookup_idx = unmatched_idx.compress(maybe_rare)
            yield idx.compress(found), contributions, lookup_idx, grams[lookup_idx]
            # An n-gram has a weight only if its suffix does.
            active[unmatched_idx] = maybe_rare
