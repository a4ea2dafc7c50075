"""Sender-to-recipient edges: per-mail contacts, the cumulative edge table
as a merge of additive partials, stored-edge validation and audit, and the
upsert of new mail into a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions import ids, text
from mailgraph.functions.sentiment import finite_or_null
from mailgraph.schemas import EDGE_COLUMNS

EDGE_KEY = ("src", "dst")


def email_edges(scored_signed: DataFrame, carry=()) -> DataFrame:
    """One row per (doc_id, distinct recipient) with sender != recipient.

    src is the trimmed, lower-cased sender (mail without '@' in it gives no
    rows); recipients are the distinct lower-cased addresses of to, cc and
    bcc. `carry` names extra columns to keep on every row.
    """
    src = text.norm_address("sender")
    return (scored_signed
            .withColumn("src", src)
            .where(F.col("src").isNotNull() & F.col("src").contains("@"))
            .select("doc_id", "src",
                    F.explode(text.recipients("to", "cc", "bcc")).alias("dst"),
                    "sent_at", "subject", "signed_sentiment", *carry)
            .where(F.col("dst") != F.col("src")))


def email_edges_to_only(dedup_mid: DataFrame, carry=()) -> DataFrame:
    """The graph job's contacts: one row per kept to-item, case kept.
    `carry` names extra columns to keep on every row."""
    src = text.strip_ws("sender")
    return (dedup_mid
            .select("message_id", src.alias("src"),
                    F.posexplode(text.split_items("to")).alias("pos", "dst"),
                    "sent_at", "subject", *carry)
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                   & (F.col("src") != F.col("dst"))
                   & F.col("src").contains("@") & F.col("dst").contains("@"))
            .select("message_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "src", "dst", "sent_at", "subject", *carry))


def _subject_pick(subject, order_cols) -> F.Column:
    """Ordering struct for the sample subject; null for empty subjects so
    they never win. The struct ends with the subject itself."""
    s = F.col(subject)
    return F.when(s.isNotNull() & (s != ""),
                  F.struct(*[F.col(c) for c in order_cols], s.alias("subject")))


def edge_partials(contacts: DataFrame, order_cols=("sent_at", "doc_id"),
                  sentiment: str | None = "signed_sentiment") -> DataFrame:
    """Additive partial aggregate per (src, dst).

    Every part is associative and commutative (count, sum, min, max and a
    max over a total order), so partials of any split of the mail merge to
    the same edge table, and Spark computes them with a map-side partial
    aggregation before the shuffle.
    """
    aggs = [F.count("*").alias("weight"),
            F.min("sent_at").alias("first_contact_at"),
            F.max("sent_at").alias("last_contact_at"),
            F.max(_subject_pick("subject", order_cols)).alias("subject_pick")]
    if sentiment:
        aggs.append(F.sum(sentiment).alias("sentiment_sum"))
    return contacts.groupBy(*EDGE_KEY).agg(*aggs)


def merge_partials(partials: DataFrame, sentiment: bool = True) -> DataFrame:
    """Merge partial aggregates (any number per pair) into one per pair."""
    aggs = [F.sum("weight").alias("weight"),
            F.min("first_contact_at").alias("first_contact_at"),
            F.max("last_contact_at").alias("last_contact_at"),
            F.max("subject_pick").alias("subject_pick")]
    if sentiment:
        aggs.append(F.sum("sentiment_sum").alias("sentiment_sum"))
    return partials.groupBy(*EDGE_KEY).agg(*aggs)


def finish_edges(merged: DataFrame, sentiment: bool = True) -> DataFrame:
    cols = [ids.edge_id("src", "dst").alias("edge_id"), "src", "dst",
            F.col("weight").cast("long").alias("weight"),
            "first_contact_at", "last_contact_at",
            F.col("subject_pick.subject").alias("sample_subject")]
    if sentiment:
        cols += [F.col("sentiment_sum").cast("double").alias("sentiment_sum"),
                 (F.col("sentiment_sum") / F.col("weight")).alias("avg_sentiment")]
    return merged.select(*cols)


def edge_table(contacts: DataFrame) -> DataFrame:
    """The cumulative directed edge table from per-mail contacts."""
    return finish_edges(edge_partials(contacts))


def valid_edge_rule() -> F.Column:
    """Rule for stored edges the graph computation accepts: both ends
    non-empty and a positive weight."""
    return (F.col("src").isNotNull() & (F.col("src") != "")
            & F.col("dst").isNotNull() & (F.col("dst") != "")
            & F.col("weight").isNotNull() & (F.col("weight") > 0))


def valid_edges(edge_docs: DataFrame) -> DataFrame:
    """Accepted stored edges, values kept exactly as stored."""
    return edge_docs.where(valid_edge_rule()).select("edge_id", "src", "dst", "weight")


def edge_store_audit(edge_docs: DataFrame) -> DataFrame:
    """Stored edges breaking an edge rule, with sorted problem codes."""
    src, dst, w = F.col("src"), F.col("dst"), F.col("weight")
    first, last = F.col("first_contact_at"), F.col("last_contact_at")
    ssum, avg = F.col("sentiment_sum"), F.col("avg_sentiment")
    checks = {
        "missing_end": src.isNull() | (src == "") | dst.isNull() | (dst == ""),
        "bad_weight": w.isNull() | (w <= 0),
        "case": ~src.eqNullSafe(text.norm_address(src)) | ~dst.eqNullSafe(text.norm_address(dst)),
        "times": (first > last) | (first.isNull() != last.isNull()),
        "avg": (ssum.isNotNull() & avg.isNotNull() & (w > 0)
                & (F.abs(avg - ssum / w) > 1e-6)),
        "id": (src.isNotNull() & dst.isNotNull()
               & ~F.col("edge_id").eqNullSafe(ids.edge_id(src, dst))),
    }
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                      for code, cond in checks.items()])
    problems = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return (edge_docs.select("edge_id", "src", "dst", problems.alias("problems"))
            .where(F.size("problems") > 0))


def _usable() -> F.Column:
    """Both ends name someone, and mail was counted."""
    named = [F.coalesce(text.strip_ws(c) != "", F.lit(False)) for c in EDGE_KEY]
    return named[0] & named[1] & F.coalesce(F.col("weight") > 0, F.lit(False))


def unusable_edges(edge_docs: DataFrame) -> DataFrame:
    """Stored edges without an end or a positive weight, as stored."""
    return edge_docs.where(~_usable())


def repaired_edges(edge_docs: DataFrame) -> DataFrame:
    """One edge per pair of trimmed, lower-cased ends, merged from all usable
    stored ones: weights and finite sentiment sums add up, the contact span
    covers all times, the subject is the latest one, and id and average are
    made anew. Repairing the result changes nothing."""
    pick = F.when(F.col("sample_subject") != "", F.struct("last_contact_at", "edge_id", "sample_subject"))
    return (edge_docs.where(_usable())
            .groupBy(*(text.norm_address(c).alias(c) for c in EDGE_KEY))
            .agg(F.sum("weight").alias("weight"),
                 F.min(F.least("first_contact_at", "last_contact_at")).alias("first_contact_at"),
                 F.max(F.greatest("first_contact_at", "last_contact_at")).alias("last_contact_at"),
                 F.max(pick).alias("pick"), F.sum(finite_or_null("sentiment_sum")).alias("sentiment_sum"))
            .select(ids.edge_id("src", "dst").alias("edge_id"), *EDGE_KEY, "weight", "first_contact_at",
                    "last_contact_at", F.col("pick.sample_subject").alias("sample_subject"), "sentiment_sum",
                    (F.col("sentiment_sum") / F.col("weight")).alias("avg_sentiment")))


def with_sentiment_of(edges: DataFrame, contacts: DataFrame) -> DataFrame:
    """`edges` with the sentiment of `contacts` (all contacts of the stored
    mail) for pairs with switched mail; the others keep their values."""
    fresh = (contacts.groupBy(*EDGE_KEY).agg(F.sum("signed_sentiment").alias("fresh"),
                                             F.bool_or("switched").alias("touched")).where("touched"))
    total = F.coalesce("fresh", "sentiment_sum")
    average = F.when(F.col("touched"), F.col("fresh") / F.col("weight")).otherwise(F.col("avg_sentiment"))
    return (edges.join(fresh, list(EDGE_KEY), "left")
            .withColumns({"sentiment_sum": total, "avg_sentiment": average}).select(*EDGE_COLUMNS))


def merge_into_store(store: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Upsert new edges into a stored edge table.

    Pairs are matched exactly on (src, dst). Stored-only rows stay as they
    are; new-only rows are taken as computed; matched pairs add weights and
    sentiment sums, widen the contact span, prefer the new subject and keep
    the stored edge_id. One full outer join, co-partitioned on the key.
    """
    s = store.select(*[F.col(c).alias("s_" + c) for c in EDGE_COLUMNS])
    n = new_edges.select(*[F.col(c).alias("n_" + c) for c in EDGE_COLUMNS])
    j = s.join(n, (F.col("s_src") == F.col("n_src")) & (F.col("s_dst") == F.col("n_dst")), "full_outer")
    both = F.col("s_edge_id").isNotNull() & F.col("n_src").isNotNull()
    store_only = F.col("n_src").isNull()
    weight = F.coalesce(F.col("s_weight").cast("long"), F.lit(0)) + F.col("n_weight")
    ssum = F.coalesce(F.col("s_sentiment_sum"), F.lit(0.0)) + F.col("n_sentiment_sum")

    def pick(c, both_expr):
        return (F.when(store_only, F.col("s_" + c))
                .when(both, both_expr)
                .otherwise(F.col("n_" + c)))

    return j.select(
        pick("edge_id", F.col("s_edge_id")).alias("edge_id"),
        pick("src", F.col("s_src")).alias("src"),
        pick("dst", F.col("s_dst")).alias("dst"),
        pick("weight", weight).cast("long").alias("weight"),
        pick("first_contact_at", F.least("s_first_contact_at", "n_first_contact_at")).alias("first_contact_at"),
        pick("last_contact_at", F.greatest("s_last_contact_at", "n_last_contact_at")).alias("last_contact_at"),
        pick("sample_subject", F.coalesce("n_sample_subject", "s_sample_subject")).alias("sample_subject"),
        pick("sentiment_sum", ssum).cast("double").alias("sentiment_sum"),
        pick("avg_sentiment", F.when(weight > 0, ssum / weight).otherwise(F.lit(0.0))).alias("avg_sentiment"),
    )
