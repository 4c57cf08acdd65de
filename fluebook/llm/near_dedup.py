"""Find near duplicates with bottom-k MinHash sketches, and verify them on full shingle sets.

1. Each shingle is hashed once, and a text's sketch retains the smallest hashes. Texts with
   identical shingle sets are collapsed into one node.
2. Nodes are added to an inverted index. Each posting list is keyed by a run: a sketch value and
   the values just before it. This keeps a common shingle from producing a long list. Linked nodes
   share many runs, so each node can skip its longest lists (prefix filtering).
3. Each node is compared with its hub, the node that heads most of its posting lists. This links
   almost all near duplicates in time linear in their number. Large components that still share
   lists are regrouped and compared in the same way, for as long as this keeps merging them.
4. In lists that still span multiple components, each node outside the largest component is
   compared with all others. If there are many such nodes, as with a widely shared passage, those
   with too many unique shingles to reach the threshold are pruned first.

Nodes are compared in tiles of bounded size, where ``sketches.link_texts`` counts overlaps, filters
them by the union-sketch estimate and verifies the rest exactly. Posting lists are never truncated,
and a pair of nodes is only emitted as a row if it is a link that merges two components.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fluebook.llm.arrays import list_array, row_numbers
from fluebook.llm.components import connected_components, relabel
from fluebook.llm.rows import text_or_empty, filter_kept_rows
from fluebook.llm.sketches import ShingleSets, SimilarityConfig, link_texts
from fluebook.llm.tasks import map_slices
from fluebook.operators.skew import broadcast_if_small, salted_join
from fluebook.sources.scratch import materialize

# Node weight is text bytes plus a fixed overhead, which bounds both bytes and nodes per block.
BLOCK_WEIGHT = 3_000_000
_NODE_WEIGHT = 2500
# Up to this many blocks, exhaustive comparison is cheaper than counting shingles to prune nodes.
_SMALL_CELL_BLOCKS = 8

_SKETCH_SCHEMA = pa.schema(
    {
        "handle": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "n_shingles": pa.int64(),
        "weight": pa.int64(),
        "digest": pa.binary(),
        "sketch": pa.list_(pa.int64()),
    }
)
_SHINGLES_SCHEMA = pa.schema(
    {"shingle": pa.int64(), "node": pa.int64(), "n": pa.int64()}
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. The full text is split into words on ASCII whitespace, with A-Z
    lowercased. A text that is null or has no words is never linked. ``component_id`` is null only
    if the component has no non-null id. Duplicate rows are each returned with the same result,
    other columns are ignored, and empty input yields an empty result.
    """
    assignments = _assign_representatives(
        docs, similarity, id_col, text_col, block_weight
    )
    return assignments.selectExpr(
        "handle.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "handle.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return one ``kept`` row per component of ``find_near_duplicates``, with all its columns."""
    assignments = _assign_representatives(
        docs, similarity, id_col, text_col, block_weight
    )
    keep_flags = assignments.selectExpr("handle", "handle = keeper AS kept")
    return filter_kept_rows(docs, _row_key(id_col, text_col), keep_flags)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash to distinguish rows that share an id."""
    text_hash = xxhash64(text_or_empty(text_col)).alias("text_hash")
    return struct(col(id_col).cast("bigint").alias("doc_id"), text_hash)


def _min_row_key() -> Column:
    return coalesce(
        F.min(when(isnotnull("handle.doc_id"), col("handle"))), F.min("handle")
    )


def _assign_representatives(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_col: str,
    text_col: str,
    block_weight: int,
) -> DataFrame:
    """Return each row's key (``handle``), ``n_shingles`` and representative's key (``keeper``)."""
    row_key = _row_key(id_col, text_col).alias("handle")
    texts = docs.select(row_key, text_or_empty(text_col).alias("text"))
    sketches = materialize(
        map_slices(
            texts, lambda batch: _compute_sketches(batch, similarity), _SKETCH_SCHEMA
        )
    )
    # Materialize so that node ids are assigned only once and a retry cannot mix two numberings.
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            _min_row_key().alias("handle"),
            first("sketch").alias("sketch"),
            F.max("weight").alias("weight"),
            count("*").alias("count"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    components = _find_components(texts, nodes, similarity, block_weight)

    members = nodes.select("digest", "handle", "node").join(components, "node", "left")
    members = members.withColumn("component", coalesce("component", "node"))
    representatives = members.groupBy("component").agg(_min_row_key().alias("keeper"))
    component_sizes = components.groupBy("component").count()
    assignments = salted_join(
        members,
        representatives,
        ["component"],
        spread_by=["node"],
        counts=component_sizes,
    )
    assignments = assignments.select("digest", "keeper")
    nonempty_docs = sketches.filter("n_shingles > 0").drop("sketch", "weight")
    assigned_docs = salted_join(
        nonempty_docs, assignments, ["digest"], spread_by=["handle"], counts=nodes
    )
    empty_docs = sketches.filter("n_shingles = 0").selectExpr(
        "handle", "n_shingles", "handle AS keeper"
    )
    return assigned_docs.drop("digest").unionByName(empty_docs)


def _compute_sketches(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[dict]:
    shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
    yield {
        "handle": batch["handle"],
        "n_shingles": shingle_sets.sizes,
        "weight": pc.binary_length(batch["text"]).to_numpy().astype(int) + _NODE_WEIGHT,
        "digest": [
            xxhash.xxh3_128_digest(shingle_sets[i].data) for i in range(len(batch))
        ],
        "sketch": list_array(*shingle_sets.sketches(similarity.sketch_size)),
    }


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return the connected ``component`` of every candidate ``node``."""
    candidates = materialize(_find_candidates(nodes, similarity))
    candidate_keys = broadcast_if_small(candidates.select("handle", "node"))
    candidate_texts = (
        texts.join(candidate_keys, "handle").select("node", "text").distinct()
    )
    linker = _TiledLinker(
        materialize(candidate_texts), candidates, similarity, block_weight
    )

    members = candidates.select(
        "node", "weight", col("node").alias("component"), "hub", "runs"
    )
    cells = _assign_hub_cells(members)
    unresolved_weight = math.inf
    while True:
        merges = linker.components(linker.in_blocks(cells))
        members = materialize(relabel(members, "component", merges, "node"))
        cells = _find_unresolved_members(members)
        prev_unresolved_weight = unresolved_weight
        unresolved_weight = linker.crowding(cells)
        if not 0 < unresolved_weight < prev_unresolved_weight / 2:
            break
    if unresolved_weight > _SMALL_CELL_BLOCKS * block_weight:
        cells = _find_unresolved_members(
            members.join(linker.too_distinctive(cells), "node", "left_anti")
        )
    merges = linker.components(linker.strays_against_all(cells))
    return materialize(
        relabel(members.select("node", "component"), "component", merges, "node")
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes sharing enough posting lists, with their ``hub`` and the ``runs`` to probe."""
    run_length = similarity.run_length
    runs = transform(
        "sketch",
        lambda _, i: xxhash64(*(get("sketch", i - lag) for lag in range(run_length))),
    )
    postings = nodes.select("node", explode(runs).alias("run"))
    run_stats = postings.groupBy("run").agg(
        count("*").alias("count"), F.min("node").alias("head")
    )
    run_stats = materialize(run_stats.filter("count > 1"))
    # collect_list is bounded: a node has at most one posting per sketch value.
    shared_runs = (
        salted_join(postings, run_stats, ["run"], spread_by=["node"], counts=run_stats)
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "run")))["run"].alias("runs"),
            mode("head", deterministic=True).alias("hub"),
        )
        .join(nodes.select("node", "handle", "weight", "n_shingles"), "node")
    )
    # When sketches hold entire sets, each value unique to one set breaks at most run_length runs.
    min_intact_runs = ceil(
        col("n_shingles") * (1 - run_length * (1 - similarity.threshold)) - 1e-9
    )
    min_overlap = greatest(
        least(min_intact_runs, lit(similarity.surely_shared(run_length))), lit(1)
    )
    prefix_length = (size("runs") - min_overlap + 1).cast("int")
    prefix_runs = F.slice("runs", 1, prefix_length).alias("runs")
    return shared_runs.filter(prefix_length > 0).select(
        "node", "handle", "weight", "hub", prefix_runs
    )


def _assign_hub_cells(members: DataFrame) -> DataFrame:
    """Assign each member to its hub's ``cell``, and also add each hub to its own cell."""
    hubs = members.join(members.select(col("hub").alias("node")).distinct(), "node")
    own_cells = hubs.filter("hub != node").withColumn("cell", col("node"))
    return materialize(
        members.withColumn("cell", col("hub")).unionByName(own_cells).drop("runs")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of posting lists that span multiple components.

    ``cell`` is the largest component in each list.
    """
    postings = members.select(
        "node", "weight", "component", explode("runs").alias("run")
    )
    unresolved_runs = materialize(
        postings.groupBy("run", "component")
        .count()
        .groupBy("run")
        .agg(
            F.max(struct("count", "component"))["component"].alias("cell"),
            count("*").alias("components"),
            F.sum("count").alias("count"),
        )
        .filter("components > 1")
    )
    cell_members = salted_join(
        postings, unresolved_runs, ["run"], spread_by=["node"], counts=unresolved_runs
    )
    return materialize(
        cell_members.select("cell", "node", "weight", "component").distinct()
    )


class _TiledLinker:
    """Partitions cells (groups of candidate nodes) into tiles and links the nodes in each tile.

    Each cell is split into blocks of about ``block_weight``. Small cells share tiles, so that each
    task has enough work to amortize the overhead of vectorized operations.
    """

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        similarity: SimilarityConfig,
        block_weight: int,
    ) -> None:
        self._texts = texts
        self._similarity = similarity
        self._block_weight = block_weight
        self._small = block_weight / 4
        total_weight = candidates.agg(F.sum("weight")).first()[0] or 1
        self._shared_tile = pmod(
            xxhash64("cell"), lit(math.ceil(total_weight / self._small))
        )

    def crowding(self, cells: DataFrame) -> int:
        """Sum the weight outside each cell's component, for cells where it exceeds one block."""
        unmerged = (
            cells.filter("component != cell")
            .groupBy("cell")
            .agg(F.sum("weight").alias("load"))
        )
        return (
            unmerged.filter(self._blocks("load") > 1).agg(F.sum("load")).first()[0] or 0
        )

    def too_distinctive(self, cells: DataFrame) -> DataFrame:
        """Return nodes with too many unique shingles, within ``cells``, to reach the threshold."""
        shingle_words = self._similarity.shingle_words

        def explode_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
            shingle_sets = ShingleSets(batch["text"], shingle_words)
            row_idx = row_numbers(shingle_sets.sizes)
            node_ids = batch["node"].take(row_idx)
            yield {
                "shingle": shingle_sets.values,
                "node": node_ids,
                "n": shingle_sets.sizes[row_idx],
            }

        texts = self._texts.join(cells.select("node").distinct(), "node")
        return (
            map_slices(texts, explode_shingles, _SHINGLES_SCHEMA)
            .groupBy("shingle")
            .agg(
                count("*").alias("holders"),
                F.min("node").alias("node"),
                F.min("n").alias("n"),
            )
            .filter("holders = 1")
            .groupBy("node", "n")
            .count()
            .filter(
                col("n") - col("count") + 1 <= col("n") * self._similarity.threshold
            )
            .select("node")
            .transform(materialize)
        )

    def in_blocks(self, cells: DataFrame) -> DataFrame:
        """Assign one tile per block, hashing large cells twice so that their blocks overlap."""
        cells = self._with_loads(cells, load=F.sum("weight"))
        num_blocks = self._blocks("load")
        tile_ids = [
            xxhash64("cell", lit(seed), self._block(num_blocks, seed))
            for seed in range(2)
        ]
        tiles = F.slice(array(*tile_ids), 1, least(num_blocks, lit(2)).cast("int"))
        return self._dealt(cells, col("load"), tiles)

    def strays_against_all(self, cells: DataFrame) -> DataFrame:
        """Build tiles pairing each block outside a cell's component with its other blocks."""
        is_unmerged = col("component") != col("cell")
        cells = self._with_loads(
            cells,
            stray_load=F.sum(when(is_unmerged, col("weight"))),
            core_load=F.sum(when(~is_unmerged, col("weight"))),
        )
        unmerged_blocks = self._blocks("stray_load")
        core_blocks = self._blocks("core_load")
        block_id = when(is_unmerged, self._block(unmerged_blocks)).otherwise(
            unmerged_blocks + self._block(core_blocks)
        )
        paired_ids = sequence(
            lit(0),
            when(is_unmerged, unmerged_blocks + core_blocks).otherwise(unmerged_blocks)
            - 1,
        )
        tiles = transform(
            array_remove(paired_ids, block_id),
            lambda other_id: xxhash64(
                "cell", least(block_id, other_id), greatest(block_id, other_id)
            ),
        )
        return self._dealt(cells, col("stray_load") + col("core_load"), tiles)

    def components(self, tiles: DataFrame) -> DataFrame:
        """Link near duplicates within each tile and return the resulting component merges."""
        similarity = self._similarity

        def link_tile(tile: pa.Table) -> pa.Table:
            old_labels = tile["component"].to_numpy()
            new_labels = link_texts(
                tile["text"].combine_chunks(), old_labels, similarity
            )
            return (
                pa.table({"a": old_labels, "b": new_labels})
                .group_by(["a", "b"])
                .aggregate([])
            )

        tile_texts = tiles.join(self._texts, "node")
        return connected_components(
            tile_texts.groupBy("tile").applyInArrow(link_tile, "a bigint, b bigint")
        )

    def _dealt(self, cells: DataFrame, load: Column, tiles: Column) -> DataFrame:
        tile_ids = when(load <= self._small, array(self._shared_tile)).otherwise(tiles)
        return cells.select(
            explode(tile_ids).alias("tile"), "node", "component"
        ).distinct()

    def _blocks(self, load_col: str) -> Column:
        return ceil(col(load_col) / self._block_weight)

    @staticmethod
    def _block(num_blocks: Column, seed: int = 0) -> Column:
        return pmod(xxhash64("node", lit(seed)), num_blocks)

    @staticmethod
    def _with_loads(cells: DataFrame, **loads: Column) -> DataFrame:
        agg_exprs = (load.alias(name) for name, load in loads.items())
        totals = materialize(
            cells.groupBy("cell").agg(count("*").alias("count"), *agg_exprs)
        )
        return salted_join(cells, totals, ["cell"], spread_by=["node"], counts=totals)
