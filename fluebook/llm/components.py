"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fluebook.operators.skew import salted_join
from fluebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the smallest node in its ``component``.

    Each iteration merges nodes into their smallest neighbour and materializes the contracted graph.
    The iteration count is logarithmic if node IDs are randomly ordered, as hashes are.
    """
    edges = materialize(edges.filter("a != b"))
    mappings = []
    while not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("b", "a"))
        min_neighbour = symmetric_edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("b")
        )
        mapping = materialize(
            min_neighbour.select("node", least("node", "b").alias("component"))
        )
        merged = relabel(relabel(edges, "a", mapping, "b"), "b", mapping, "a").filter(
            "a != b"
        )
        canonical = merged.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.distinct())
        mappings.append(mapping)
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(relabel(mapping, "component", components, "node"))
    return components


def relabel(
    df: DataFrame, node_col: str, components: DataFrame, salt_by: str
) -> DataFrame:
    """Replace node IDs in ``node_col`` with component IDs, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("merged")
    )
    joined = salted_join(df, lookup, [node_col], "left", spread_by=[salt_by])
    return joined.withColumn(node_col, coalesce("merged", node_col)).select(df.columns)
