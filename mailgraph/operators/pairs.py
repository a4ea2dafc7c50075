"""Correspondence between two people, and the all-pairs form of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions import text


def pair_emails(scored_signed: DataFrame, a: str, b: str) -> DataFrame:
    """All mail from a to b or from b to a (recipients from to, cc, bcc).

    The sender filter runs first, so only the two people's mail is split
    into recipient lists.
    """
    a = (a or "").strip().lower()
    b = (b or "").strip().lower()
    s = scored_signed.withColumn("sender_norm", text.norm_address("sender"))
    if not a or not b or a == b:
        return _shape(s.where(F.lit(False)), a, b)
    s = s.where(F.col("sender_norm").isin(a, b))
    rcpt = text.recipients("to", "cc", "bcc")
    other = F.when(F.col("sender_norm") == a, F.lit(b)).otherwise(F.lit(a))
    return _shape(s.where(F.array_contains(rcpt, other)), a, b)


def _shape(rows: DataFrame, a: str, b: str) -> DataFrame:
    other = F.when(F.col("sender_norm") == a, F.lit(b)).otherwise(F.lit(a))
    return rows.select(
        "doc_id",
        F.concat(F.col("sender_norm"), F.lit(" → "), other).alias("direction"),
        F.col("sender_norm").alias("sender"),
        text.subject_key("subject").alias("subject"),
        F.coalesce(F.upper("sentiment"), F.lit("N/A")).alias("sentiment"),
        F.coalesce("sentiment_score", F.lit(0.0)).alias("sentiment_score"),
        "signed_sentiment", "sent_at", "ingested_at")


def pair_summary(pair_rows: DataFrame, a: str, b: str) -> DataFrame:
    a = (a or "").strip().lower()
    b = (b or "").strip().lower()
    return pair_rows.agg(
        F.lit(a).alias("a"), F.lit(b).alias("b"),
        F.count("*").alias("total"),
        F.count_if(F.col("sender") == a).alias("a_to_b"),
        F.count_if(F.col("sender") == b).alias("b_to_a"),
        F.coalesce(F.avg("signed_sentiment"), F.lit(0.0)).alias("avg_sentiment"))


def pair_topics(pair_rows: DataFrame, top: int = 10) -> DataFrame:
    return (pair_rows.groupBy("subject").agg(F.count("*").alias("n_emails"))
            .orderBy(F.col("n_emails").desc(), F.col("subject")).limit(top))


def pair_matrix(contacts: DataFrame) -> DataFrame:
    """Per unordered pair: counts each way, mean signed sentiment, span."""
    p1, p2 = F.least("src", "dst"), F.greatest("src", "dst")
    return (contacts.select(p1.alias("person_1"), p2.alias("person_2"), "src",
                            "signed_sentiment", "sent_at")
            .groupBy("person_1", "person_2")
            .agg(F.count_if(F.col("src") == F.col("person_1")).alias("n_1_to_2"),
                 F.count_if(F.col("src") == F.col("person_2")).alias("n_2_to_1"),
                 F.count("*").alias("total"),
                 F.avg("signed_sentiment").alias("avg_sentiment"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"))
            .select("person_1", "person_2", "n_1_to_2", "n_2_to_1", "total",
                    "avg_sentiment", "first_sent_at", "last_sent_at"))


def busiest_recipient(contacts: DataFrame, a: str) -> str | None:
    """The most frequent recipient of `a` (ties by address), as a scalar."""
    a = (a or "").strip().lower()
    row = (contacts.where(F.col("src") == a).groupBy("dst").agg(F.count("*").alias("n"))
           .orderBy(F.col("n").desc(), F.col("dst")).select("dst").first())
    return row["dst"] if row else None
