"""Connected components of a large undirected graph by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of `edges` (a, b): the smallest id
    that can be reached from it.

    Each round hooks every vertex to its smallest neighbour, if that is
    smaller, and redraws the edges between the hooked-to vertices, until no
    edge is left. A star vanishes in one round. Vertices with very many
    edges are safe: minima are combined before the shuffle, and the joins
    read both sides from plain tables, so that skewed partitions are split.
    """
    edges = stored(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
                .where("a <> b").distinct())
    labels = stored(_both_ways(edges).select(F.col("a").alias("id")).distinct()
                 .withColumn("component", F.col("id")))
    while not edges.isEmpty():
        hooks = stored(_both_ways(edges).groupBy(F.col("a").alias("vertex"))
                    .agg(F.min("b").alias("hook"))
                    .withColumn("hook", F.least("vertex", "hook")))
        labels = stored(labels.join(hooks, labels.component == hooks.vertex, "left")
                     .select("id", F.coalesce("hook", "component").alias("component")))
        first = edges.join(hooks, edges.a == hooks.vertex).select(
            F.col("hook").alias("a"), "b")
        edges = stored(first.join(hooks, first.b == hooks.vertex)
                    .select("a", F.col("hook").alias("b"))
                    .where("a <> b")
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct())
    return labels


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )).alias("e")).select("e.a", "e.b")
