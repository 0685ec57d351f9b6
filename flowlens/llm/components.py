"""Scalable connected components using iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.sources.storage import stage_as_parquet


def merge_priority(node: Column) -> Column:
    """Return a node's unique, pseudo-random priority. Nodes merge into the neighbour with the lowest value."""
    return F.xxhash64(node)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a representative of its ``component``. Node ids are longs.

    Each iteration merges every node into whichever of itself and its neighbours has the lowest
    :func:`merge_priority`. Priorities are pseudo-random, so even a long chain shrinks by a constant
    factor per iteration. Each iteration is materialized, minima are partially aggregated before the
    shuffle, and adjacency lists are never collected.
    """
    merge_mappings = []
    while True:
        merge_target = F.when(
            merge_priority(F.col("a")) < merge_priority(F.col("b")), F.col("a")
        ).otherwise(F.col("b"))
        mapping = stage_as_parquet(
            edges.select(
                merge_target.alias("first"), F.explode(F.array("a", "b")).alias("node")
            )
            .groupBy("node")
            .agg(F.min_by("first", merge_priority(F.col("first"))).alias("component"))
        )
        merge_mappings.append(mapping)
        edges = stage_as_parquet(
            edges.join(mapping.toDF("a", "x"), "a")
            .join(mapping.toDF("b", "y"), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    components = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
