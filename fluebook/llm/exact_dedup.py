"""Exact text deduplication by deterministic block naming, using only DataFrame expressions.

Texts are split into fixed-size blocks, which are sorted so that identical blocks get the same
integer ID (the ``name`` column). Adjacent IDs are paired and assigned new IDs in the same way,
level by level, until each text has a single ID. That ID and its level form the text's content key.
IDs are assigned by comparing content, so keys of different texts never collide.

The text is shuffled once. Each subsequent level shuffles a few numbers per block and has half as
many blocks as the previous level.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    rank,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from fluebook.llm.rows import repeat_rows, filter_kept_rows
from fluebook.operators.combining import union_by_name
from fluebook.operators.skew import ROWS_PER_SALT, salted_join
from fluebook.sources.scratch import materialize

BLOCK_BYTES = 2048
# Only the most frequent blocks are salted. The rest are too rare to cause straggler tasks.
_MAX_SALTED_BLOCKS = 100_000

# The digest only distinguishes rows with the same ID; it is not used to compare texts.
_ROW_KEY_COLS = ["doc_id", "digest"]
_CONTENT_KEY_COLS = ["level", "name"]


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are compared byte for byte, with null treated as empty. Each duplicate
    group keeps the row with the largest ID; null IDs sort lowest. Repeated rows are counted and
    returned individually, and exactly one row per group is marked ``kept``. Other columns are
    ignored, and empty input produces an empty result.
    """
    content_keys = materialize(
        _compute_content_keys(_blocks(docs, id_col, text_col, block_bytes))
    )
    groups = content_keys.groupBy(*_CONTENT_KEY_COLS).agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    joined = salted_join(content_keys, groups, _CONTENT_KEY_COLS, spread_by=["doc_id"])
    return repeat_rows(joined, "copies", "copy").select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their original columns."""
    results = find_exact_duplicates(docs, id_col, text_col, block_bytes)
    keep_flags = results.select(
        _row_key("doc_id", col("text_sha256")).alias("handle"), "kept"
    )
    return filter_kept_rows(
        docs, _row_key(id_col, sha2(_to_bytes(text_col), 256)), keep_flags
    )


def _to_bytes(text_col: str) -> Column:
    return coalesce(col(text_col), lit("")).cast("binary")


def _row_key(id_col: str, sha256: Column) -> Column:
    return struct(col(id_col).alias("doc_id"), unhex(sha256).alias("digest"))


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """Explode texts into blocks: ``value``, ``position``, ``width`` (block count) and ``salts``."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts = docs.select(col(id_col).alias("doc_id"), _to_bytes(text_col).alias("body"))
    texts = texts.withColumns(
        {
            "digest": unhex(sha2("body", 256)),
            "width": greatest(ceil(length("body") / block_bytes), lit(1)).cast("int"),
            "copies": lit(1).cast("bigint"),
        }
    )
    chunks = transform(
        sequence(lit(0), col("width") - 1),
        lambda position: substring(
            "body", position * block_bytes + 1, lit(block_bytes)
        ),
    )
    blocks = texts.select(
        *_ROW_KEY_COLS, "copies", "width", posexplode(chunks).alias("position", "value")
    )
    blocks = blocks.withColumn("value_hash", xxhash64("value"))
    # Using sqrt(count) salts balances sorting a block's copies against merging their IDs.
    hot_blocks = (
        blocks.groupBy("value_hash")
        .count()
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), "value_hash")
        .limit(_MAX_SALTED_BLOCKS)
        .select("value_hash", ceil(sqrt("count")).alias("salts"))
    )
    salted = blocks.join(broadcast(hot_blocks), "value_hash", "left")
    return salted.fillna(1, "salts").drop("value_hash")


def _compute_content_keys(blocks: DataFrame) -> DataFrame:
    """Return each distinct row's content key (``level``, ``name``) and number of ``copies``."""
    levels = [_assign_value_ids(blocks)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter("width > 1")))
        )
    root_ids = union_by_name(
        level_df.filter("width = 1").withColumn("level", lit(level))
        for level, level_df in enumerate(levels)
    )
    return root_ids.groupBy(*_ROW_KEY_COLS, *_CONTENT_KEY_COLS).agg(
        F.sum("copies").alias("copies")
    )


def _assign_value_ids(values: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer ID, ``name``, that is unique to each distinct value.

    Values are hashed into buckets and sorted; an ID encodes the bucket and the rank within it.
    Skewed values are salted across several buckets, then mapped to the smallest of their IDs.
    """
    salt = pmod(xxhash64(*_ROW_KEY_COLS, "position"), col("salts"))
    bucket = shiftrightunsigned(xxhash64("value", salt), 32)
    bucket_window = Window.partitionBy("bucket").orderBy("value")
    is_first_occurrence = row_number().over(bucket_window) == rank().over(bucket_window)
    is_representative = (col("salts") > 1) & is_first_occurrence
    value_id = shiftleft(dense_rank().over(bucket_window).cast("bigint"), 32) + col(
        "bucket"
    )
    ranked = materialize(
        values.withColumn("bucket", bucket)
        .withColumns({"name": value_id, "value": when(is_representative, col("value"))})
        .drop("bucket")
    )
    ids = ranked.drop("value")
    salted_values = ranked.filter(isnotnull("value"))
    if salted_values.isEmpty():
        return ids
    canonical_id = F.min("name").over(Window.partitionBy("value"))
    id_mapping = salted_values.select("name", canonical_id.alias("smallest"))
    remapped = (
        ids.filter("salts > 1")
        .join(id_mapping, "name")
        .withColumn("name", col("smallest"))
    )
    return ids.filter("salts = 1").unionByName(remapped.drop("smallest"))


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level's values, padding an unpaired last ID with null."""
    is_left = col("position") % 2 == 0
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    pairs = ids.groupBy(
        *_ROW_KEY_COLS, "width", shiftright("position", 1).alias("pair")
    ).agg(
        struct(left.alias("left"), right.alias("right")).alias("value"),
        F.sum(when(is_left, col("copies"))).alias("copies"),
        # A pair is no more frequent than its rarer element, so the smaller salt count suffices.
        F.min("salts").alias("salts"),
    )
    next_width = shiftright(col("width") + 1, 1)
    return pairs.withColumnRenamed("pair", "position").withColumn("width", next_width)
