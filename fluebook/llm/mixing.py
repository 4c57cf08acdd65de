"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source and converted to a sampling rate. Each document is emitted
``floor(rate)`` times, plus once more if its hash is below the rate's fractional part. All steps
use DataFrame expressions, and the table of sources is never assumed to be small.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fluebook.llm.rows import repeat_rows, uniform_hash
from fluebook.operators.skew import salted_join, make_temp_column_name
from fluebook.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``budget`` is the target output size as a multiple of the corpus size. Each source is capped at
    ``max_repeats`` times its own size.
    """

    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_repeats <= 0:
            raise ValueError(
                "budget must not be negative, and max_repeats must be positive"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words in the full text, split on ASCII whitespace. Null counts as 0."""
    num_words = regexp_count(col(text_col), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times computed by ``assign_copies``."""
    plan_col = make_temp_column_name("plan", docs)
    copy_index_col = make_temp_column_name("copy", docs)
    with_plan = _with_sampling_plan(docs, weights, size, config, plan_col)
    with_copies = with_plan.withColumn(plan_col, _copies(col(plan_col)["rate"], config))
    return repeat_rows(with_copies, plan_col, copy_index_col).drop(
        plan_col, copy_index_col
    )


def assign_copies(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``copies`` to every row, and the ``source_size``, ``target`` and ``rate`` of its source.

    ``weights`` has the columns ``source`` and ``weight``, and ``size`` gives a document's size.
    Null is treated as a regular source, and a null size counts as 0. A source without a positive
    weight or size gets no copies. Multiple weights for one source are summed. Duplicate rows are
    counted separately, and rows with the same id, including null, share one random draw. Existing
    columns with the output names are overwritten, and empty input yields an empty result.
    """
    plan_col = make_temp_column_name("plan", docs)
    new_columns = {
        name: col(plan_col)[name] for name in ("source_size", "target", "rate")
    }
    new_columns["copies"] = _copies(new_columns["rate"], config)
    return (
        _with_sampling_plan(docs, weights, size, config, plan_col)
        .withColumns(new_columns)
        .drop(plan_col)
    )


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    order = asc_nulls_last("source")
    sources = (
        docs.select(col(source_col).alias("source"))
        .distinct()
        .repartitionByRange(order)
    )
    partitioned = materialize(sources.withColumn("part", spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        partitioned.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    source_idx = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(value) for value in cycle]), (source_idx % len(cycle)).cast("int")
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    return partitioned.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _copies(rate: Column, config: MixConfig) -> Column:
    has_extra_copy = uniform_hash(lit(config.seed), config.id_col) < rate - floor(rate)
    return floor(rate) + has_extra_copy.cast("bigint")


def _with_sampling_plan(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig, plan_col: str
) -> DataFrame:
    """Add the struct column ``plan_col`` with the size, target and rate of each row's source."""
    join_key = make_temp_column_name("source", docs)
    # Wrap the key in a struct to make the joins null-safe.
    keyed_docs = docs.withColumn(
        join_key, struct(col(config.source_col).alias("source"))
    )
    source_sizes = keyed_docs.groupBy(join_key).agg(
        coalesce(F.sum(size), lit(0)).alias("source_size"), count("*").alias("count")
    )
    source_weights = weights.groupBy(struct("source").alias(join_key)).agg(
        F.sum("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    sources = materialize(
        source_sizes.join(source_weights, join_key, "left").withColumn("weight", weight)
    )

    size_cap = col("source_size") * float(config.max_repeats)
    target = least(
        col("weight") * _solve_budget_per_weight(sources, size_cap, config.budget),
        size_cap,
    )
    rate = (
        when(col("source_size") == 0, 0.0)
        .when(target == size_cap, float(config.max_repeats))
        .otherwise(target / col("source_size"))
    )
    plan = struct("source_size", target.alias("target"), rate.alias("rate"))
    plans = sources.select(join_key, plan.alias(plan_col))
    return salted_join(
        keyed_docs, plans, [join_key], spread_by=[config.id_col], counts=sources
    ).drop(join_key)


def _solve_budget_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Return the budget per unit of weight after redistributing the excess of capped sources."""
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (
            col("weight") * budget_per_weight >= size_cap
        )
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return budget_per_weight
        budget_per_weight = max(
            budget_per_weight, (budget * total_size - capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped
