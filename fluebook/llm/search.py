"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(block, shard) pair is processed in one task. The task builds an inverted index of the shard,
accumulates each query term's weighted postings into a dense score array, and selects the top k with
a partial sort. Spark merges the per-shard results. Neither side is broadcast, so both can scale.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fluebook.llm.arrays import run_start_mask, row_numbers
from fluebook.llm.tasks import prepare_executors
from fluebook.sources.scratch import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
# Query-candidate pairs scored per batch, sized to keep the scores in the CPU cache.
_SCORES_PER_BATCH = 1 << 19
# Postings covering at least this fraction of a shard are stored densely to avoid indexed adds.
_DENSITY_THRESHOLD = 0.1
_LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors by ``floor(scale * x)`` to sparse ``id``, ``terms``, ``weights`` rows.

    Vectors that are null or contain a null, NaN or infinite component are dropped. Weights are
    clamped to the 64-bit integer range. Other columns are ignored.
    """
    dense_df = vectors.select(
        col(id_col).alias("id"), col(vector_col).cast("array<double>").alias("vector")
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        "vector", lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    nonzero = F.filter(entries, lambda entry: entry["weight"] != 0)
    sparse_df = dense_df.filter(is_finite).select("id", nonzero.alias("entries"))
    return sparse_df.selectExpr(
        "id", "entries.term AS terms", "entries.weight AS weights"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs are sparse rows with an integer ``id``, distinct ``terms`` and their integer
    ``weights``. Every candidate is scored, so those sharing no term score 0 and outrank negative
    scores. Ties go to the smaller id, and scores are clamped to the 64-bit integer range. Rows
    containing a null are dropped, identical rows are deduplicated, and different queries with the
    same id are ranked separately. If either input is empty, so is the result.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    queries, num_blocks = _dealt(queries, "block", block_rows)
    candidates, num_shards = _dealt(candidates, "shard", shard_rows)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    prepare_executors(queries.sparkSession)
    queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    shard_top_k_df = (
        queries.groupBy("block", "shard")
        .cogroup(candidates.groupBy("block", "shard"))
        .applyInArrow(
            search, "query_id bigint, row_hash bigint, id bigint, score bigint"
        )
    )
    rank_window = Window.partitionBy("query_id", "row_hash").orderBy(
        desc("score"), "id"
    )
    ranked_df = shard_top_k_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select("query_id", "rank", "id", "score")


def _dealt(df: DataFrame, bucket_col: str, bucket_size: int) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash bucket in ``bucket_col``, and the bucket count."""
    array_cols = (
        col(column).cast("array<bigint>").alias(column)
        for column in ("terms", "weights")
    )
    typed_df = df.select(col("id").cast("bigint").alias("id"), *array_cols)
    is_valid = isnotnull("id") & forall(concat("terms", "weights"), isnotnull)
    valid_df = materialize(typed_df.filter(is_valid).distinct())
    num_buckets = max(1, math.ceil(valid_df.count() / bucket_size))
    hashed_df = valid_df.withColumn("row_hash", xxhash64("id", "terms", "weights"))
    return (
        hashed_df.withColumn(
            bucket_col, pmod("row_hash", lit(num_buckets)).cast("int")
        ),
        num_buckets,
    )


class _Postings(NamedTuple):
    rows: np.ndarray | None
    weights: np.ndarray


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    score_dtype = _choose_score_dtype(_largest_norm(queries) * _largest_norm(shard))
    sparse_index = _build_inverted_index(shard, score_dtype)
    index = {
        term: _densify(postings, len(ids)) for term, postings in sparse_index.items()
    }
    results = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        scores = _accumulate_scores(
            queries[start : start + batch_size], index, len(ids), score_dtype
        )
        excluded = (
            query_ids[start : start + batch_size, np.newaxis] == ids
        ) & skip_own_id
        query_idx, candidate_idx = _select_top_k(scores, excluded, k)
        results.append(
            np.stack(
                [
                    start + query_idx,
                    ids[candidate_idx],
                    scores[query_idx, candidate_idx],
                ]
            )
        )
    query_idx, top_ids, top_scores = np.concatenate(results, axis=1)
    query_keys = queries.select(["id", "row_hash"]).take(query_idx)
    columns = [*query_keys.columns, top_ids, top_scores]
    return pa.table(columns, ["query_id", "row_hash", "id", "score"])


def _flatten_entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and weight of every sparse entry."""
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    return (
        row_numbers(pc.list_value_length(vectors["terms"]).to_numpy()),
        terms,
        weights,
    )


def _largest_norm(vectors: pa.Table) -> float:
    row_idx, _, weights = _flatten_entries(vectors)
    return math.sqrt(np.bincount(row_idx, weights.astype(float) ** 2).max(initial=1))


def _choose_score_dtype(bound: float) -> type:
    """Return the narrowest integer dtype for ``bound``, the norm product capping partial sums."""
    dtypes = (np.int16, np.int32, np.int64)
    return next(
        (dtype for dtype in dtypes if bound * 1.001 < np.iinfo(dtype).max), object
    )


def _build_inverted_index(vectors: pa.Table, score_dtype: type) -> dict[int, _Postings]:
    row_idx, terms, weights = _flatten_entries(vectors)
    order = np.argsort(terms, kind="stable")
    row_idx = row_idx[order]
    terms = terms[order]
    weights = weights[order].astype(score_dtype)
    starts = np.flatnonzero(run_start_mask(terms))
    postings = map(
        _Postings, np.split(row_idx, starts)[1:], np.split(weights, starts)[1:]
    )
    return dict(zip(terms[starts].tolist(), postings, strict=True))


def _densify(postings: _Postings, shard_size: int) -> _Postings:
    if len(postings.rows) < _DENSITY_THRESHOLD * shard_size:
        return postings
    weights = np.zeros(shard_size, postings.weights.dtype)
    weights[postings.rows] = postings.weights
    return _Postings(None, weights)


def _accumulate_scores(
    queries: pa.Table, index: dict[int, _Postings], shard_size: int, score_dtype: type
) -> np.ndarray:
    scores = np.zeros((len(queries), shard_size), score_dtype)
    for term, query_postings in _build_inverted_index(queries, score_dtype).items():
        if (postings := index.get(term)) is not None:
            cells = (
                query_postings.rows
                if postings.rows is None
                else np.ix_(query_postings.rows, postings.rows)
            )
            scores[cells] += query_postings.weights[:, np.newaxis] * postings.weights
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if score_dtype is object
        else scores
    )


def _select_top_k(
    scores: np.ndarray, excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores. Earlier columns win ties."""
    masked_scores = np.where(excluded, np.iinfo(scores.dtype).min, scores)
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(masked_scores, kth, axis=1)[:, [kth]]
    query_idx, candidate_idx = np.nonzero((masked_scores >= cutoff) & ~excluded)
    order = np.argsort(
        2 * query_idx + (scores[query_idx, candidate_idx] == cutoff[query_idx, 0]),
        kind="stable",
    )
    in_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    return query_idx[in_top_k], candidate_idx[order][in_top_k]
