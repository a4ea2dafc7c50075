"""Copies of one mail under different document ids, as the mailboxes of its
sender and its recipients each hold one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions import text
from mailgraph.operators import edges as E
from mailgraph.operators.lineage import cut


def _squeezed(column: str):
    return text.squeeze_ws(F.coalesce(F.col(column), F.lit("")))


def mail_ids(emails: DataFrame) -> DataFrame:
    """The mail (`mail_id`) that each document is a copy of: the smallest
    doc_id with the same sender, send time, subject and body, white space
    aside. Documents without a sender, a send time or a body have no copies.

    Bodies are compared by digest and stay where they are. The first documents
    are stored before the join, so that Spark can split a mail with very many
    copies.
    """
    same = ["sender", "sent_at", "subject", "body"]
    keys = emails.select(
        "doc_id", text.norm_address("sender").alias("sender"), "sent_at",
        F.sha2(_squeezed("subject"), 256).alias("subject"),
        F.when(_squeezed("body") != "", F.sha2(_squeezed("body"), 256)).alias("body"))
    first = cut(keys.dropna(subset=same).groupBy(*same)
                .agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return keys.join(first, same, "left").select("doc_id", F.coalesce("first", "doc_id").alias("mail_id"))


def contacts_of_mails(emails: DataFrame, ids: DataFrame) -> DataFrame:
    """Contacts as of `email_edges` with each mail counted once: its
    recipients are those of all its copies together. Subject and sentiment
    come from its first copy, or its first one with a sentiment."""
    copies = emails.join(ids, "doc_id")
    label = F.when(F.col("sentiment").isNotNull(), F.struct("doc_id", "signed_sentiment"))
    mails = copies.groupBy("mail_id").agg(
        F.first("sent_at").alias("sent_at"), F.min(F.struct("doc_id", "subject")).alias("first"),
        F.min(label).alias("label"))
    pairs = E.email_edges(copies, carry=["mail_id"]).select("mail_id", *E.EDGE_KEY).distinct()
    return pairs.join(mails, "mail_id").select(
        F.col("mail_id").alias("doc_id"), *E.EDGE_KEY, "sent_at", F.col("first.subject").alias("subject"),
        F.coalesce("label.signed_sentiment", F.lit(0.0)).alias("signed_sentiment"))
