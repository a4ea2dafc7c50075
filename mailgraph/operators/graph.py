"""Graph metrics over stored edges: vertices, degrees, PageRank (plain and
weighted), weakly connected components, per-person metrics, community
summaries, graph stats and approximate distinct-correspondent counts.

Iterative algorithms are DataFrame loops. Lineage is cut every few rounds
with reliable checkpoints in the session's checkpoint folder, so a lost
executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.config import INTERNAL_MARKER, PAGERANK_ITERATIONS, PAGERANK_RESET
from mailgraph.operators.lineage import cut, pinned

# Cut iterative state every this many rounds.
CHECKPOINT_EVERY = 3
# Out-links above which a source's links are spread over several tasks,
# and the most such heavy sources: their ranks, some 100 bytes each, are
# broadcast every round.
SOURCE_SPLIT = 100_000
MAX_HEAVY_SOURCES = 100_000


def vertices(valid: DataFrame) -> DataFrame:
    """Distinct endpoints of valid edges (exact strings)."""
    return (valid.select(F.col("src").alias("email"))
            .union(valid.select(F.col("dst").alias("email")))
            .distinct())


def distinct_edges(valid: DataFrame) -> DataFrame:
    return valid.select("src", "dst").distinct()


def degrees(valid: DataFrame) -> DataFrame:
    """In/out/total degree over distinct directed edges, weight ignored.

    One aggregation over the two endpoint roles; every endpoint appears,
    so no join with the vertex list is needed.
    """
    e = distinct_edges(valid)
    roles = (e.select(F.col("src").alias("email"), F.lit(0).alias("i"), F.lit(1).alias("o"))
             .union(e.select(F.col("dst").alias("email"), F.lit(1).alias("i"), F.lit(0).alias("o"))))
    return (roles.groupBy("email")
            .agg(F.sum("i").cast("long").alias("in_degree"),
                 F.sum("o").cast("long").alias("out_degree"))
            .withColumn("total_degree", F.col("in_degree") + F.col("out_degree")))


def _pagerank(weighted_edges: DataFrame, verts: DataFrame, reset: float, iterations: int,
              source_split: int | None = None) -> DataFrame:
    """weighted_edges: distinct (src, dst, w); verts: (email). Each source
    passes its rank to its out-links in proportion to w. Returns (email,
    pagerank), scaled to sum to the vertex count.

    Links of ordinary sources are hash-partitioned by src once and kept, so
    each round's join with the ranks (which leave the per-vertex sum
    partitioned by vertex) shuffles neither side; the one shuffle per round
    is the per-destination sum, partially aggregated map-side. Every vertex
    contributes a zero row to that sum, so vertices without in-links keep a
    rank without a join against the vertex list.

    Sources with more than `source_split` out-links are heavy. They are found
    from the counts before any link moves: their links are spread over (src,
    hash(dst) mod k) partitions and never meet in one task. Their ranks (at
    most edges / source_split rows) are broadcast to them.
    """
    edges, verts = pinned(weighted_edges), pinned(verts)
    per_src = pinned(edges.groupBy("src").agg(F.count("*").alias("n"), F.sum("w").alias("wsum")))
    n_edges = per_src.agg(F.sum("n")).first()[0] or 0
    split = source_split or max(SOURCE_SPLIT, -(-n_edges // MAX_HEAVY_SOURCES))
    heavy_srcs = per_src.where(F.col("n") > split)
    share = (F.col("w") / F.col("wsum")).alias("share")
    light, heavy = edges, None
    if not heavy_srcs.isEmpty():
        light = edges.join(F.broadcast(heavy_srcs), "src", "left_anti")
        part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("n") / split))
        heavy = pinned(edges.join(F.broadcast(heavy_srcs), "src")
                       .select("src", "dst", share, part.alias("b"))
                       .repartition("src", "b").drop("b"))
    light = pinned(light.repartition("src").join(per_src, "src").select("src", "dst", share))
    zero = verts.select(F.col("email").alias("dst"), F.lit(0.0).alias("c"))
    ranks = verts.select(F.col("email").alias("id"), F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        contrib = (light.join(ranks, light.src == ranks.id)
                   .select("dst", (F.col("rank") * F.col("share")).alias("c")))
        if heavy is not None:
            hot = ranks.join(F.broadcast(heavy_srcs.select(F.col("src").alias("id"))), "id", "left_semi")
            contrib = contrib.unionByName(
                heavy.join(F.broadcast(hot), heavy.src == hot.id)
                .select("dst", (F.col("rank") * F.col("share")).alias("c")))
        ranks = (contrib.unionByName(zero).groupBy("dst").agg(F.sum("c").alias("s"))
                 .select(F.col("dst").alias("id"),
                         (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("rank")))
        if i % CHECKPOINT_EVERY == 0 or i == iterations:
            ranks = cut(ranks)
    totals = ranks.agg(F.count("*").alias("n"), F.sum("rank").alias("total")).first()
    for df in (edges, verts, per_src, light, heavy):
        if df is not None:
            df.unpersist()
    scale = (totals["n"] / totals["total"]) if totals["total"] else 1.0
    return ranks.select(F.col("id").alias("email"), (F.col("rank") * F.lit(scale)).alias("pagerank"))


def pagerank(valid: DataFrame, reset: float = PAGERANK_RESET,
             iterations: int = PAGERANK_ITERATIONS, source_split: int | None = None) -> DataFrame:
    """PageRank over distinct directed edges (weight ignored): ranks start
    at 1.0, r' = reset + (1 - reset) * sum r(u)/outdeg(u); after the last
    round ranks are scaled to sum to the vertex count."""
    e = distinct_edges(valid).withColumn("w", F.lit(1.0))
    return _pagerank(e, vertices(valid), reset, iterations, source_split)


def weighted_pagerank(valid: DataFrame, reset: float = PAGERANK_RESET,
                      iterations: int = PAGERANK_ITERATIONS,
                      source_split: int | None = None) -> DataFrame:
    """PageRank where each edge passes rank in proportion to its summed
    weight among the source's out-edges."""
    e = valid.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    return _pagerank(e, vertices(valid), reset, iterations, source_split)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every child has one parent and no parent is a child."""
    multi_parent = (e.groupBy("u").agg(F.count("*").alias("k"))
                    .where(F.col("k") > 1).select("u"))
    parent_is_child = (e.select(F.col("v").alias("u")).distinct()
                       .join(e.select("u"), "u", "left_semi"))
    return multi_parent.union(parent_is_child).isEmpty()


def _smallest(pairs: DataFrame, node: str, other: str, name: str) -> DataFrame:
    """`pairs` with the smallest `other` of each `node` as `name`.

    The minima are stored before the join. Both sides then reach it straight
    from a shuffle, which lets Spark split the partition of a hub.
    """
    return pairs.join(cut(pairs.groupBy(node).agg(F.min(other).alias(name))), node)


def connected_components(valid: DataFrame) -> DataFrame:
    """Weakly connected components, each labelled by its smallest member.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) over
    an edge set oriented child > parent, until every child has one parent
    and no parent is a child: the edges are then stars rooted at each
    component's minimum. Every round is checkpointed.
    """
    verts = vertices(valid)
    e = cut(valid.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .distinct())
    while not _is_star_forest(e):
        # Large star: link every larger neighbour of x to min(N(x) + x).
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
            e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        large = cut(_smallest(both, "x", "y", "my").where(F.col("y") > F.col("x"))
                    .select(F.col("y").alias("u"), F.least("x", "my").alias("v"))
                    .distinct())
        # Small star: link u and its smaller neighbours to the smallest one.
        e = cut(_smallest(large, "u", "v", "m")
                .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                        F.col("m").alias("v"))
                .distinct())
    return (verts.join(e, verts.email == e.u, "left")
            .select("email", F.coalesce("v", "email").alias("community_id")))


def vertex_metrics(valid: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Degrees, PageRank, community and internal flag per vertex."""
    valid = cut(distinct_edges(valid))
    return (degrees(valid)
            .join(pagerank(valid), "email")
            .join(connected_components(valid), "email")
            .select("email", "in_degree", "out_degree", "total_degree", "pagerank",
                    "community_id", F.col("email").contains(marker).alias("is_internal")))


def communities(members: DataFrame) -> DataFrame:
    """Sizes of the communities of `members` (community_id, is_internal), and
    their largest PageRank when `members` has it."""
    top = [F.max("pagerank").alias("max_pagerank")] if "pagerank" in members.columns else []
    return (members.groupBy("community_id")
            .agg(F.count("*").alias("member_count"),
                 F.sum(F.col("is_internal").cast("long")).alias("internal_member_count"), *top)
            .withColumn("all_internal", F.col("member_count") == F.col("internal_member_count")))


def graph_stats(edge_docs: DataFrame, metrics: DataFrame, comms: DataFrame) -> DataFrame:
    """One row: stored edges (before validation), vertices, communities and
    the computation time. A single global aggregation over tagged rows."""
    tagged = (edge_docs.select(F.lit(0).alias("t"))
              .union(metrics.select(F.lit(1).alias("t")))
              .union(comms.select(F.lit(2).alias("t"))))
    return tagged.agg(
        F.count_if(F.col("t") == 0).cast("long").alias("total_edges"),
        F.count_if(F.col("t") == 1).cast("long").alias("total_vertices"),
        F.count_if(F.col("t") == 2).cast("long").alias("total_communities"),
        F.current_timestamp().alias("last_computed_at"))


def approx_degrees(contacts: DataFrame, rsd: float = 0.025) -> DataFrame:
    """Approximate distinct correspondents per address (HyperLogLog++).

    One pass gives each contact to both its ends. Sketches are built map-side
    and merged, so a sender with millions of rows costs one sketch per
    partition, not one task holding its rows. rsd 0.025 gives 2,048 registers
    (about 1.5 KB per person and side): small cardinalities are counted
    almost exactly, large ones within a few percent.
    """
    nobody = F.lit(None).cast("string")
    ends = F.array(F.struct(F.col("src").alias("email"), F.col("dst").alias("to"), nobody.alias("by")),
                   F.struct(F.col("dst").alias("email"), nobody.alias("to"), F.col("src").alias("by")))
    return (contacts.select(F.inline(ends)).groupBy("email")
            .agg(F.approx_count_distinct("to", rsd).alias("est_out"),
                 F.approx_count_distinct("by", rsd).alias("est_in")))


def weighted_degrees(valid: DataFrame) -> DataFrame:
    """Per vertex: mail sent and received, the sums of stored edge weights
    on its out- and in-edges (every stored row counts), and the number of
    distinct correspondents on each side."""
    roles = (valid.select(F.col("src").alias("email"), F.col("weight").alias("w_out"),
                          F.lit(0).alias("w_in"), F.col("dst").alias("other_out"),
                          F.lit(None).cast("string").alias("other_in"))
             .union(valid.select(F.col("dst").alias("email"), F.lit(0).alias("w_out"),
                                 F.col("weight").alias("w_in"),
                                 F.lit(None).cast("string").alias("other_out"),
                                 F.col("src").alias("other_in"))))
    return (roles.groupBy("email")
            .agg(F.sum("w_out").cast("long").alias("mails_sent"),
                 F.sum("w_in").cast("long").alias("mails_received"),
                 F.count_distinct("other_out").alias("recipients"),
                 F.count_distinct("other_in").alias("senders")))
