"""Batch jobs that write tables: the archive backfill, the graph snapshot
refresh, repair and rescoring of the store, the email table, the feed
quarantine and the edge-store upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.operators import copies as CP
from mailgraph.operators import edges as E
from mailgraph.operators import graph as G
from mailgraph.operators import people as PP
from mailgraph.operators import records as R
from mailgraph.operators import scoring as SC
from mailgraph.operators import search as SE
from mailgraph.operators.lineage import cut
from mailgraph.schemas import SCORED_EMAIL_SCHEMA, conform
from mailgraph.sources import feed as FD
from mailgraph.sources import raw as RW
from mailgraph.sources import store
from mailgraph.sources.tables import path_exists


def _graph_tables(edge_store: DataFrame, valid: DataFrame) -> dict[str, DataFrame]:
    metrics = cut(G.vertex_metrics(valid))
    comms = G.communities(metrics)
    return {"vertex_metrics": metrics, "communities": comms,
            "graph_stats": G.graph_stats(edge_store, metrics, comms)}


def refresh_graph_metrics(edge_store: DataFrame, out_root: str) -> DataFrame | None:
    """Recompute per-person metrics, communities and stats from the whole
    edge store and replace the three snapshot tables together, so that people
    who left the graph do not linger. When no edge is valid nothing is written
    and the previous snapshot stays. Returns the vertex metrics as written, or
    None."""
    spark = edge_store.sparkSession
    valid = cut(E.valid_edges(edge_store))
    if valid.isEmpty():
        return None
    store.publish(spark, out_root, _graph_tables(edge_store, valid))
    return store.read(spark, out_root, "vertex_metrics")


read_snapshot = store.read


def backfill(raw: DataFrame, scores: DataFrame, root: str) -> None:
    """Build the whole store from the raw archive: emails, edges, vertex
    metrics, communities and graph stats, published together. Of records with
    the same document id the one with the greatest file path counts, so the
    order of rows and repeated rows change nothing."""
    spark = raw.sparkSession
    records = R.with_doc_ids(RW.normalize_messages(raw))
    emails = cut(SC.scored_emails(R.keep_latest(records, "doc_id", order=("file_path",)), scores))
    edges = cut(E.edge_table(E.email_edges(SC.with_signed_sentiment(emails))))
    store.publish(spark, root, {"emails": emails, "edges": edges,
                                **_graph_tables(edges, E.valid_edges(edges))})


def repair_edge_store(edge_docs: DataFrame, root: str) -> None:
    """Replace the edge table by the repaired one, and the quarantine table by
    the stored edges that cannot be used."""
    store.publish(edge_docs.sparkSession, root, {
        "edges": E.repaired_edges(edge_docs), "edge_quarantine": E.unusable_edges(edge_docs)})


def rescore_store(spark: SparkSession, root: str, scores: DataFrame, model: str) -> None:
    """Switch the stored emails to another model's labels where it has some,
    and correct the sentiment of the edges that they touch.

    Both tables are replaced together, and edges are summed anew from the
    emails instead of adding differences: a run that failed or is repeated
    applies nothing twice.
    """
    emails = store.read(spark, root, "emails")
    switched = cut(SC.switched_to(emails, scores, model))
    edges = E.with_sentiment_of(store.read(spark, root, "edges"),
                                E.email_edges(SC.with_signed_sentiment(switched), carry=["switched"]))
    store.publish(spark, root, {"emails": switched, "edges": edges})


def count_mails_once(emails: DataFrame, root: str) -> None:
    """Replace the edge table by one in which the copies of a mail count once,
    and the table that tells which mail each document is a copy of. `emails`
    has signed sentiments."""
    ids = cut(CP.mail_ids(emails))
    store.publish(emails.sparkSession, root, {
        "mail_copies": ids, "edges": E.edge_table(CP.contacts_of_mails(emails, ids))})


def merge_people(decoded: DataFrame, root: str) -> DataFrame:
    """Replace the tables from address to person and of mail between people,
    and return the people with their metrics."""
    owners = cut(PP.mailbox_people(decoded))
    contacts = cut(PP.person_contacts(R.recipient_lists(R.dedup_emails(decoded)), owners))
    edges = PP.person_edges(contacts)
    spark = decoded.sparkSession
    store.publish(spark, root, {"person_edges": edges, "people": PP.people_of(edges, owners)})
    return PP.merged_people(contacts, store.read(spark, root, "person_edges"), store.read(spark, root, "people"))


def index_mail(dedup: DataFrame, root: str) -> None:
    """Replace the full-text index by one over `dedup`."""
    store.publish(dedup.sparkSession, root, SE.search_index(dedup))


def search_mail(spark: SparkSession, root: str, searches: Sequence[str], n: int = 10) -> DataFrame:
    """The `n` most relevant emails of each search, from the stored index."""
    names = ("search_postings", "search_mail", "search_words", "search_size")
    return SE.search({name: store.read(spark, root, name) for name in names}, searches, n)


def write_email_table(scored: DataFrame, out: str) -> DataFrame:
    """Write the keyed email table (one row per doc_id) to a new folder.
    Non-finite scores are nulled before writing, so the stored table holds
    no NaN or infinity."""
    conform(scored, SCORED_EMAIL_SCHEMA).write.mode("errorifexists").parquet(out)
    return scored.sparkSession.read.parquet(out)


def write_quarantine(feed: DataFrame, out: str) -> DataFrame:
    """Write the feed rows whose value is not a JSON object to a new folder."""
    FD.feed_quarantine(feed).write.mode("errorifexists").parquet(out)
    return feed.sparkSession.read.parquet(out)


def upsert_edge_store(store: DataFrame, new_edges: DataFrame, out: str,
                      batch_tag: str, ledger: str) -> DataFrame:
    """Merge one batch of new edges into the store and write the result,
    keyed by edge_id, to a new folder `out`. The batch is recorded in a
    ledger; a batch already merged is not merged again (the result written
    then is returned)."""
    spark = store.sparkSession
    merged_before = path_exists(spark, ledger) and not (
        spark.read.parquet(ledger).where(F.col("batch") == batch_tag).isEmpty())
    if merged_before:
        done = spark.read.parquet(ledger).where(F.col("batch") == batch_tag).first()
        return spark.read.parquet(done["out"])
    merged = E.merge_into_store(store, new_edges)
    merged.write.mode("errorifexists").parquet(out)
    spark.createDataFrame([(batch_tag, out)], "batch string, out string").write \
        .mode("append").parquet(ledger)
    return spark.read.parquet(out)

