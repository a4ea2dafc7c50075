"""Dashboard read queries: names, pairs, recent mail, approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailgraph.operators import graph as G
from mailgraph.operators import names as N
from mailgraph.operators import pairs as PR
from mailgraph.operators import rankings as RK
from mailgraph.operators.edges import email_edges
from mailgraph.plans import feed as F
from mailgraph.plans import graph as GP

# The person whose correspondence the pair queries show by default: the
# heaviest sender of the archive.
DEFAULT_PERSON_A = "toren.quellbrook@corvane.example"


def address_names(spark: SparkSession, base: str) -> DataFrame:
    return N.address_names(F.dedup_emails(spark, base))


def display_names(spark: SparkSession, base: str) -> DataFrame:
    return N.display_names(GP.edge_docs(spark, base))


def folder_names(spark: SparkSession, base: str) -> DataFrame:
    return N.folder_names(F.decode_feed(spark, base))


def sender_names(spark: SparkSession, base: str) -> DataFrame:
    return N.sender_names(F.dedup_emails(spark, base))


def email_name_map(spark: SparkSession, base: str) -> DataFrame:
    return N.email_name_map(GP.edge_docs(spark, base), F.dedup_emails(spark, base))


def people_labels(spark: SparkSession, base: str) -> DataFrame:
    return N.people_labels(email_name_map(spark, base))


def relations_table(spark: SparkSession, base: str) -> DataFrame:
    return N.relations_table(RK.top_edges(GP.edge_docs(spark, base), 30), email_name_map(spark, base))


def people_table(spark: SparkSession, base: str) -> DataFrame:
    return N.people_table(GP.top_people(spark, base), email_name_map(spark, base))


def recent_emails(spark: SparkSession, base: str) -> DataFrame:
    return RK.recent_emails(F.scored_emails(spark, base))


def latest_sent(spark: SparkSession, base: str) -> DataFrame:
    return RK.latest_sent(F.scored_emails(spark, base))


def recent_mail_list(spark: SparkSession, base: str) -> DataFrame:
    return N.recent_mail_list(recent_emails(spark, base), email_name_map(spark, base))


def traffic_by_scope(spark: SparkSession, base: str) -> DataFrame:
    return RK.traffic_by_scope(F.email_edges(spark, base))


def approx_degrees(spark: SparkSession, base: str) -> DataFrame:
    # who wrote to whom does not depend on the scores
    mail = F.dedup_emails(spark, base).withColumn("signed_sentiment", lit(0.0))
    return G.approx_degrees(email_edges(mail))


def approx_top_subjects(spark: SparkSession, base: str) -> DataFrame:
    return RK.approx_top_subjects(F.dedup_emails(spark, base))


def pair_matrix(spark: SparkSession, base: str) -> DataFrame:
    return PR.pair_matrix(F.email_edges(spark, base))


def default_pair(spark: SparkSession, base: str, a: str = DEFAULT_PERSON_A) -> tuple[str, str]:
    """Person a and a's most frequent recipient (ties by address)."""
    b = PR.busiest_recipient(F.email_edges(spark, base), a)
    return a, b or ""


def pair_emails(spark: SparkSession, base: str, a: str | None = None,
                b: str | None = None) -> DataFrame:
    if a is None or b is None:
        a, b = default_pair(spark, base)
    return PR.pair_emails(F.scored_signed(spark, base), a, b)


def pair_summary(spark: SparkSession, base: str, a: str | None = None,
                 b: str | None = None) -> DataFrame:
    if a is None or b is None:
        a, b = default_pair(spark, base)
    return PR.pair_summary(pair_emails(spark, base, a, b), a, b)


def pair_topics(spark: SparkSession, base: str, a: str | None = None,
                b: str | None = None) -> DataFrame:
    return PR.pair_topics(pair_emails(spark, base, a, b))
