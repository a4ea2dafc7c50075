"""Record keying, de-duplication and projections of decoded feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.functions import ids, text
from mailgraph.functions.dates import record_time
from mailgraph.schemas import RECORD_FIELDS

# Delivery order of feed rows: later arrival wins, then partition, then offset.
DELIVERY_ORDER = ("arrived_at", "partition", "offset")


def keep_latest(df: DataFrame, keys, order=DELIVERY_ORDER) -> DataFrame:
    """One row per key: the row greatest in `order`.

    Planned as row_number() = 1 over the key, which Spark turns into a
    partial group limit before the shuffle, so repeated keys are dropped
    map-side. Use it for keys without heavy hitters (document ids).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def with_doc_ids(decoded: DataFrame) -> DataFrame:
    """Add doc_id (message id when non-empty, else file path); drop rows
    that have neither."""
    did = ids.doc_id()
    return (decoded.withColumn("doc_id", did)
            .where(F.col("doc_id").isNotNull() & (F.col("doc_id") != "")))


def doc_ids(decoded: DataFrame) -> DataFrame:
    return with_doc_ids(decoded).select(
        "topic", "partition", "offset", "doc_id", "message_id", "file_path")


def dedup_emails(decoded: DataFrame) -> DataFrame:
    """Latest delivered record per doc_id across the whole feed."""
    latest = keep_latest(with_doc_ids(decoded), "doc_id")
    return latest.select("doc_id", *RECORD_FIELDS, "arrived_at", "partition", "offset")


def dedup_by_message_id(decoded: DataFrame) -> DataFrame:
    """Latest record per non-blank message id (records without one dropped)."""
    kept = decoded.where(F.col("message_id").isNotNull()
                         & (text.strip_ws("message_id") != ""))
    return keep_latest(kept, "message_id").select(
        "message_id", "file_path", "sender", "to", "sent_at", "subject", "arrived_at")


def typed_emails(dedup: DataFrame) -> DataFrame:
    """Typed email shape: address arrays, an event timestamp, constant
    attachment fields."""
    return dedup.select(
        "doc_id", "message_id", "sender",
        text.split_items("to").alias("recipients"),
        text.split_items("cc").alias("cc"),
        text.split_items("bcc").alias("bcc"),
        "subject", "body",
        record_time("sent_at").alias("sent_at"),
        F.lit(False).alias("has_attachments"),
        F.lit(None).cast(T.ArrayType(T.StringType())).alias("attachment_names"),
        F.col("x_folder").alias("folder"),
        F.lit(None).cast(T.StringType()).alias("thread_id"),
    )


def recipient_lists(dedup: DataFrame) -> DataFrame:
    """Distinct lower-cased recipient addresses of to, cc and bcc."""
    rcpt = text.recipients("to", "cc", "bcc")
    return dedup.select(
        "doc_id",
        text.norm_address("sender").alias("sender_norm"),
        rcpt.alias("recipients"),
    ).withColumn("n_recipients", F.size("recipients"))


def clean_bodies(dedup: DataFrame) -> DataFrame:
    return dedup.select("doc_id", "body", text.clean_body("body").alias("clean_body"))
