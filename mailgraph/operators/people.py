"""People instead of addresses: the addresses that one mailbox owner wrote
from count as one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.functions import text
from mailgraph.operators import graph as G
from mailgraph.operators.lineage import cut

_SENT = r"^([^/]+)/(?:sent|_sent_mail|sent_items)/"


def mailbox_people(decoded: DataFrame) -> DataFrame:
    """`address` and `person_id` of everyone who sent mail from a mailbox. An
    address belongs to the mailbox with most of its sent files; a person is a
    mailbox, named by its smallest address."""
    sent = (decoded.select(text.norm_address("sender").alias("address"), "file_path",
                           F.regexp_extract("file_path", _SENT, 1).alias("mailbox"))
            .where("mailbox <> '' AND contains(address, '@')").distinct()
            .groupBy("address", "mailbox").count())
    best = F.max_by("mailbox", F.struct("count", "rank"))
    # of equal counts the smallest mailbox wins
    ranked = sent.withColumn("rank", -F.dense_rank().over(
        Window.partitionBy("address").orderBy("mailbox")))
    owned = ranked.groupBy("address").agg(best.alias("mailbox"))
    names = owned.groupBy("mailbox").agg(F.min("address").alias("person_id"))
    return owned.join(names, "mailbox").select("address", "person_id")


def person_contacts(lists: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per email and pair of different people that it leads from and
    to. `lists` is as of `recipient_lists`; addresses without an owner are
    people of their own."""
    pairs = (lists.where("contains(sender_norm, '@')")
             .select("doc_id", F.col("sender_norm").alias("src"), F.explode("recipients").alias("dst")))
    for end in ("src", "dst"):
        owner = owners.select(F.col("address").alias(end), "person_id")
        pairs = (pairs.join(owner, end, "left")
                 .withColumn(end, F.coalesce("person_id", end)).drop("person_id"))
    return pairs.where("src <> dst").select("doc_id", "src", "dst").distinct()


def person_edges(contacts: DataFrame) -> DataFrame:
    """Emails per pair of people."""
    return contacts.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def people_of(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """`address` and `person_id` of all owners and everyone in the graph."""
    others = G.vertices(edges).join(owners, F.col("email") == F.col("person_id"), "left_anti")
    return owners.unionByName(others.select(F.col("email").alias("address"), F.col("email").alias("person_id")))


def merged_people(contacts: DataFrame, edges: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person with a contact: addresses, emails sent and received,
    and the metrics of the graph between people."""
    addresses = people.groupBy("person_id").agg(F.array_sort(F.collect_set("address")).alias("addresses"))
    # an email has one sender, but many recipients
    sent = (contacts.select("doc_id", F.col("src").alias("person_id")).distinct()
            .groupBy("person_id").agg(F.count("*").alias("n_sent")))
    received = contacts.groupBy(F.col("dst").alias("person_id")).agg(F.count("*").alias("n_received"))
    metrics = G.degrees(edges).join(G.pagerank(cut(edges)), "email").withColumnRenamed("email", "person_id")
    return (metrics.join(addresses, "person_id").join(sent, "person_id", "left")
            .join(received, "person_id", "left")
            .select("person_id", "addresses", F.coalesce("n_sent", F.lit(0)).alias("n_sent"),
                    F.coalesce("n_received", F.lit(0)).alias("n_received"),
                    "in_degree", "out_degree", "pagerank"))
