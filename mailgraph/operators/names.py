"""Display names: address parsing, names from addresses and folder paths,
the per-person name map, and the name-decorated dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.config import NO_SUBJECT
from mailgraph.functions import text
from mailgraph.operators import graph as G
from mailgraph.operators.edges import valid_edges
from mailgraph.operators.lineage import cut


def address_names(dedup: DataFrame) -> DataFrame:
    """Every distinct address item (sender and list items) split into
    display name and lower-cased address."""
    sender = F.array(text.strip_ws("sender"))
    items = F.concat(sender, text.split_items("to"), text.split_items("cc"), text.split_items("bcc"))
    items = F.filter(items, lambda x: x.isNotNull() & (F.length(x) > 0))
    raw = dedup.select(F.explode(items).alias("raw")).distinct()
    parts = text.address_parts("raw")
    return raw.select("raw", parts["name"].alias("name"), parts["address"].alias("address"))


def vertex_emails(edge_docs: DataFrame) -> DataFrame:
    """Distinct trimmed, lower-cased vertex addresses of the stored graph."""
    return (G.vertices(valid_edges(edge_docs))
            .select(text.norm_address("email").alias("email")).distinct())


def display_names(edge_docs: DataFrame) -> DataFrame:
    return vertex_emails(edge_docs).select("email", text.name_from_address("email").alias("name"))


def folder_names(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("x_folder").isNotNull()).select("x_folder").distinct()
            .select("x_folder", text.name_from_folder("x_folder").alias("name")))


def sender_names(dedup: DataFrame) -> DataFrame:
    """Per sender, the folder-derived name of its newest mail that yields one.

    An aggregation (max_by) rather than a window, so a sender with a large
    share of all mail is reduced map-side instead of landing in one task.
    """
    rows = (dedup.select(text.norm_address("sender").alias("sender_norm"),
                         text.name_from_folder("x_folder").alias("name"),
                         "arrived_at", "partition", "offset")
            .where(F.col("sender_norm").isNotNull() & (F.col("sender_norm") != "")
                   & F.col("name").isNotNull()))
    newest = F.max_by("name", F.struct("arrived_at", "partition", "offset"))
    return rows.groupBy("sender_norm").agg(newest.alias("name"))


def email_name_map(edge_docs: DataFrame, dedup: DataFrame) -> DataFrame:
    """One name per vertex: folder-derived sender name, else derived from
    the address."""
    names = sender_names(dedup).withColumnRenamed("sender_norm", "email")
    return (vertex_emails(edge_docs).join(names, "email", "left")
            .select("email",
                    F.coalesce("name", text.name_from_address("email")).alias("name"),
                    F.when(F.col("name").isNotNull(), F.lit("folder"))
                    .otherwise(F.lit("address")).alias("source")))


def people_labels(name_map: DataFrame) -> DataFrame:
    return name_map.select("email", F.concat("name", F.lit(" <"), "email", F.lit(">")).alias("label"))


def _with_names(small: DataFrame, name_map: DataFrame, pairs) -> DataFrame:
    """Attach names to a small (top-n) table, which is computed once.

    The name map is first cut to the addresses the small table mentions
    (a broadcast semi join with a side bounded by n), then joined back.
    """
    small = cut(small)
    keys = None
    for col, _ in pairs:
        k = small.select(text.norm_address(col).alias("email"))
        keys = k if keys is None else keys.union(k)
    wanted = name_map.join(F.broadcast(keys.distinct()), "email", "left_semi").select("email", "name")
    out = small
    for col, alias in pairs:
        m = wanted.select(F.col("email").alias("_k"), F.col("name").alias(alias))
        out = (out.join(F.broadcast(m), text.norm_address(col) == F.col("_k"), "left")
               .drop("_k")
               .withColumn(alias, F.coalesce(F.col(alias),
                                             text.name_from_address(text.norm_address(col)))))
    return out


def relations_table(top: DataFrame, name_map: DataFrame) -> DataFrame:
    first = top.where(F.col("rank") <= 30)
    named = _with_names(first, name_map, [("src", "from_name"), ("dst", "to_name")])
    return named.select("rank", "from_name", "to_name", "weight",
                        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
                        "sample_subject", "src", "dst")


def people_table(people: DataFrame, name_map: DataFrame) -> DataFrame:
    named = _with_names(people, name_map, [("email", "name")])
    return named.select("rank", "name", "email", "pagerank", "total_degree", "in_degree",
                        "out_degree", "community_id")


def recent_mail_list(recent: DataFrame, name_map: DataFrame) -> DataFrame:
    named = _with_names(recent, name_map, [("sender", "who")])
    subj = F.when(F.col("subject").isNull() | (F.col("subject") == ""), F.lit(NO_SUBJECT)) \
        .otherwise(F.col("subject"))
    return named.select(
        "rank",
        F.substring(subj, 1, 50).alias("subject_text"),
        "who",
        F.coalesce("sentiment_score", F.lit(0.0)).alias("score"),
        F.coalesce(F.date_format("sent_at", "yyyy-MM-dd'T'HH:mm"), F.lit("N/A")).alias("sent_text"),
        F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss").alias("ingested_text"))
