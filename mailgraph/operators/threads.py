"""Conversations: mail threads by subject and shared people, and how fast
people answer within them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.functions import text
from mailgraph.functions.dates import record_time
from mailgraph.operators import graph as G
from mailgraph.operators.lineage import cut
from mailgraph.operators.spread import latest_before, with_positions


def base_subject(subject) -> Column:
    """The subject in lower case, white space squeezed, without any number of
    leading reply and forward marks."""
    return F.regexp_replace(text.squeeze_ws(F.lower(subject)), "^(?:(?:re|fwd?): ?)+", "")


def thread_mail(dedup: DataFrame) -> DataFrame:
    """What threads need of each de-duplicated email."""
    return dedup.select(
        "doc_id", base_subject("subject").alias("subject"), record_time("sent_at").alias("sent_at"),
        text.norm_address("sender").alias("sender"), text.recipients("to", "cc", "bcc").alias("recipients"))


def thread_ids(mail: DataFrame) -> DataFrame:
    """`mail` (as of `thread_mail`) with its `thread_id`: the smallest doc_id
    that can be reached over emails with the same subject and a person in common.

    Every email is linked to the first one of each of its (subject, person)
    keys, so that a key of n emails gives n links, not n squared. The first
    ones are stored before the join: both its sides then come straight from a
    shuffle, which lets Spark split a key that much of the mail shares.
    """
    people = F.array_union("recipients", F.when(F.col("sender").contains("@"), F.array("sender"))
                           .otherwise(F.array().cast("array<string>")))
    keys = (mail.where("subject <> ''")
            .select("doc_id", "subject", F.explode(people).alias("person")))
    first = cut(keys.groupBy("subject", "person").agg(F.min("doc_id").alias("dst"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    links = (keys.join(first, ["subject", "person"]).where("doc_id <> dst")
             .select(F.col("doc_id").alias("src"), "dst").distinct())
    members = G.connected_components(cut(links))
    return (mail.join(members.select(F.col("email").alias("doc_id"), "community_id"), "doc_id", "left")
            .withColumn("thread_id", F.coalesce("community_id", "doc_id")).drop("community_id"))


def mail_threads(mail: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per email: its thread, the thread's size and the email's place
    in it by send time (unknown times last), then doc_id."""
    rows = thread_ids(mail).select("doc_id", "thread_id", "sent_at")
    order = [F.col("sent_at").isNull(), F.col("sent_at"), F.col("doc_id")]
    return with_positions(rows, "thread_id", order, parts).select(
        "doc_id", "thread_id", F.col("size").alias("thread_size"), F.col("position").cast("int"))


def replies(threaded: DataFrame, parts: int | None = None) -> DataFrame:
    """Emails that answer another one: `doc_id`, `sender`, the email they
    answer (`answered`) and `delay_s`.

    An email from p to q answers the latest earlier one from q to p in its
    thread. Both are rows of the key (thread, q, p), so this is an as-of join
    within keys.
    """
    sent = threaded.select("thread_id", "doc_id", "sender", "sent_at", F.explode("recipients").alias("other")).where(
        "sender <> other")
    wrote = F.struct("sent_at", "doc_id")
    ends = F.array(
        F.struct(F.col("sender").alias("q"), F.col("other").alias("p"), wrote.alias("wrote"),
                 F.lit(None).cast("string").alias("reply")),
        F.struct(F.col("other").alias("q"), F.col("sender").alias("p"),
                 F.lit(None).cast(sent.select(wrote.alias("w")).schema["w"].dataType).alias("wrote"),
                 F.col("doc_id").alias("reply")))
    rows = sent.select("thread_id", "sent_at", F.explode(ends).alias("end")).select("thread_id", "sent_at", "end.*")
    found = latest_before(rows, ["thread_id", "q", "p"], "sent_at", "wrote", parts)
    return (found.where("reply IS NOT NULL AND latest IS NOT NULL").groupBy(F.col("reply").alias("doc_id"))
            .agg(F.first("p").alias("sender"), F.first("sent_at").alias("sent_at"), F.max("latest").alias("latest"))
            .select("doc_id", "sender", F.col("latest.doc_id").alias("answered"),
                    ((F.unix_micros("sent_at") - F.unix_micros("latest.sent_at")) / 1e6).alias("delay_s")))


def reply_times(mail: DataFrame, parts: int | None = None) -> DataFrame:
    """Per person who got mail from others: emails received, replies written,
    emails answered by them, and the exact median delay of the replies. Emails
    without a send time or a sender's address only help to form threads."""
    threaded = cut(thread_ids(mail).where("sent_at IS NOT NULL AND contains(sender, '@')"))
    received = (threaded.select("sender", F.explode("recipients").alias("email")).where("sender <> email")
                .groupBy("email").agg(F.count("*").alias("n_received")))
    ranked = with_positions(replies(threaded, parts), "sender", [F.col("delay_s"), F.col("doc_id")], parts)
    middle = F.abs(2 * F.col("position") - F.col("size") - 1) <= 1
    wrote = ranked.groupBy("sender").agg(F.count("*").alias("n_replies"),
                                         F.avg(F.when(middle, F.col("delay_s"))).alias("median_delay_s"))
    answered = (ranked.select("sender", "answered").distinct().groupBy("sender")
                .agg(F.count("*").alias("n_answered")))
    stats = wrote.join(answered, "sender").withColumnRenamed("sender", "email")
    return received.join(stats, "email", "left").select(
        "email", "n_received", F.coalesce("n_replies", F.lit(0)).alias("n_replies"),
        F.coalesce("n_answered", F.lit(0)).alias("n_answered"), "median_delay_s")
