"""Top-k and headline queries.

Every top-k is `orderBy(...).limit(n)`, which Spark plans as a per-partition
top-n followed by a merge of at most n rows per partition; ranks and
"largest value" scalings are computed afterwards over those n rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import INTERNAL_MARKER
from mailgraph.functions import text
from mailgraph.operators.edges import valid_edge_rule


def accepted_edges(edge_docs: DataFrame) -> DataFrame:
    """Stored edge rows (all columns) that pass the graph's validity rule."""
    return edge_docs.where(valid_edge_rule())


def ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows in `order` with a 1-based rank column first."""
    top = df.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *top.columns)


def top_edges(edge_docs: DataFrame, n: int = 120) -> DataFrame:
    """Heaviest valid stored edges; ties by src, dst, edge_id."""
    e = accepted_edges(edge_docs)
    order = [F.col("weight").desc(), F.col("src"), F.col("dst"), F.col("edge_id")]
    return ranked(e, order, n).select(
        "rank", "edge_id", "src", "dst", "weight",
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
        "sample_subject", "last_contact_at")


def recent_edges(edge_docs: DataFrame, n: int = 5) -> DataFrame:
    """Most recently contacted stored edges (all rows, valid or not)."""
    e = edge_docs.where(F.col("last_contact_at").isNotNull())
    order = [F.col("last_contact_at").desc(), F.col("edge_id")]
    return ranked(e, order, n).select(
        "rank", "edge_id", "src", "dst", "weight", "last_contact_at", "sample_subject")


def _pagerank_order() -> list[Column]:
    # PageRank sums differ in the last bits with summation order; values
    # equal to 1e-9 relative tie and fall back to the email.
    key = F.round(F.col("pagerank") / F.pow(F.lit(10.0), F.floor(F.log10("pagerank"))), 9)
    return [F.floor(F.log10("pagerank")).desc(), key.desc(), F.col("email")]


def top_people(metrics: DataFrame, n: int = 100) -> DataFrame:
    """Vertices with the highest PageRank; near-ties by email."""
    return ranked(metrics, _pagerank_order(), n).select(
        "rank", "email", "in_degree", "out_degree", "total_degree", "pagerank",
        "community_id", "is_internal")


def top_people_by_degree(edge_docs: DataFrame, n: int = 40,
                         marker: str = INTERNAL_MARKER) -> DataFrame:
    """People ranked by stored edge rows touching them (exact counts),
    scored against the busiest person."""
    roles = (edge_docs.where(F.col("src").isNotNull())
             .select(F.col("src").alias("email"), F.lit(0).alias("i"), F.lit(1).alias("o"))
             .union(edge_docs.where(F.col("dst").isNotNull())
                    .select(F.col("dst").alias("email"), F.lit(1).alias("i"), F.lit(0).alias("o"))))
    counts = (roles.groupBy("email")
              .agg(F.sum("i").cast("long").alias("in_degree"),
                   F.sum("o").cast("long").alias("out_degree"))
              .withColumn("total_degree", F.col("in_degree") + F.col("out_degree")))
    top = ranked(counts, [F.col("total_degree").desc(), F.col("email")], n)
    # The busiest person is rank 1, so the maximum is taken over the n rows.
    best = F.max("total_degree").over(Window.partitionBy())
    return top.select(
        "rank", "email", "in_degree", "out_degree", "total_degree",
        (F.col("total_degree") / best).alias("score"),
        F.col("email").contains(marker).alias("is_internal"))


def community_overview(comms: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("member_count").desc(), F.col("community_id")]
    return ranked(comms, order, n).select(
        "rank", "community_id", "member_count", "internal_member_count",
        F.when(F.col("all_internal"), F.lit("internal")).otherwise(F.lit("mixed")).alias("scope"))


def top_subgraph(people: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes (top people) and the top edges among them, with display sizes.

    `people` is top_people (first 40 used), `edges` is top_edges; both are
    bounded by their n, so the broadcast joins and single-window maxima
    here run over at most a few hundred rows.
    """
    nodes = people.where(F.col("rank") <= 40)
    size = F.lit(10.0) + F.lit(40.0) * F.col("pagerank") / F.max("pagerank").over(Window.partitionBy())
    node_rows = nodes.select(
        F.lit("node").alias("kind"), "email",
        F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("int").alias("weight"), size.alias("size"),
        F.lit(None).cast("double").alias("width"))
    widths = edges.withColumn(
        "width", F.lit(1.0) + F.lit(8.0) * F.col("weight") / F.max("weight").over(Window.partitionBy()))
    ids = F.broadcast(nodes.select("email"))
    kept = (widths.join(ids.withColumnRenamed("email", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("email", "dst"), "dst", "left_semi"))
    edge_rows = kept.select(
        F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("email"),
        "src", "dst", F.col("weight").cast("int").alias("weight"),
        F.lit(None).cast("double").alias("size"), "width")
    return node_rows.unionByName(edge_rows)


def relations_overview(top: DataFrame) -> DataFrame:
    """Mean avg_sentiment and total weight over the first 30 top edges."""
    first = top.where(F.col("rank") <= 30)
    return first.agg(
        F.count("*").alias("n_edges"),
        F.coalesce(F.avg(F.coalesce("avg_sentiment", F.lit(0.0))), F.lit(0.0)).alias("mean_avg_sentiment"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"))


def recent_emails(scored: DataFrame, n: int = 15) -> DataFrame:
    order = [F.col("ingested_at").desc(), F.col("sent_at").desc_nulls_last(), F.col("doc_id")]
    return ranked(scored, order, n).select(
        "rank", "doc_id", "sender", "subject", "sentiment", "sentiment_score",
        "sent_at", "ingested_at")


def latest_sent(scored: DataFrame, n: int = 5) -> DataFrame:
    """Latest emails by send time, with the number of all stored emails."""
    total = scored.count()
    e = scored.where(F.col("sent_at").isNotNull())
    order = [F.col("sent_at").desc(), F.col("doc_id")]
    return ranked(e, order, n).select(
        "rank", "doc_id", "sender", "subject", "sent_at",
        F.lit(total).cast("long").alias("total"))


def traffic_by_scope(contacts: DataFrame, marker: str = INTERNAL_MARKER) -> DataFrame:
    """Contacts, distinct emails and mean signed sentiment by scope pair."""
    def scope(c):
        return F.when(F.col(c).contains(marker), F.lit("internal")).otherwise(F.lit("external"))
    return (contacts.select(scope("src").alias("src_scope"), scope("dst").alias("dst_scope"),
                            "doc_id", "signed_sentiment")
            .groupBy("src_scope", "dst_scope")
            .agg(F.count("*").alias("n_contacts"),
                 F.countDistinct("doc_id").alias("n_emails"),
                 F.avg("signed_sentiment").alias("avg_sentiment")))


def approx_top_subjects(dedup: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """Most frequent display subjects in one pass with bounded memory.

    Partitions keep frequent-items sketches, which are merged. They track four
    subjects for each one of `capacity`, so that every estimate is within
    N / (capacity + 1) of the exact count for N mails.
    """
    top = dedup.select(text.subject_key("subject").alias("key")).agg(
        F.expr(f"approx_top_k(key, {int(k)}, {4 * int(capacity)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("subject"), F.col("count").cast("long").alias("est_count"))
