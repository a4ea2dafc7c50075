"""Does the record feed hold every mail of the archive, intact?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.functions.text import strip_ws
from mailgraph.operators.records import DELIVERY_ORDER
from mailgraph.schemas import RECORD_FIELDS
from mailgraph.sources import feed as FD
from mailgraph.sources import raw as RW


def _marks() -> F.Column:
    """A digest of each record field as trimmed text, so that comparing does
    not move bodies."""
    return F.array(*(F.md5(F.coalesce(strip_ws(F.col(c).cast("string")), F.lit(""))) for c in RECORD_FIELDS))


def archived_records(raw: DataFrame) -> DataFrame:
    """The record of each archived file that holds a message."""
    return RW.normalize_messages(raw.where("message <> ''").dropDuplicates(["file"]))


def reconciled(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per file of the archive or the feed: `status`, and the fields in
    which its latest readable feed record differs (`changed_fields`).

    missing: archived, but not in the feed. broken: archived, and no feed row
    of it can be read. lost: neither archived nor readable. unarchived:
    readable, but not archived. Else same or changed.
    """
    archive = archived_records(raw).select("file_path", _marks().alias("archived"))
    sent = (FD.decode_feed(feed, carry=["key"]).withColumn("marks", _marks()).select("key", *DELIVERY_ORDER, "marks")
            .unionByName(feed.select("key"), allowMissingColumns=True)
            .groupBy(F.col("key").alias("file_path"))
            .agg(F.max(F.when(F.col("marks").isNotNull(), F.struct(*DELIVERY_ORDER, "marks"))).alias("latest"))
            .select("file_path", F.lit(True).alias("sent"), F.col("latest.marks").alias("read")))
    differ = F.array_sort(F.filter(F.array(*(
        F.when(F.col("archived")[i] != F.col("read")[i], F.lit(name)) for i, name in enumerate(RECORD_FIELDS))),
        lambda name: name.isNotNull()))
    known, read = F.col("archived").isNotNull(), F.col("read").isNotNull()
    status = (F.when(F.col("sent").isNull(), "missing").when(known & ~read, "broken").when(~read, "lost")
              .when(~known, "unarchived").when(F.size(differ) == 0, "same").otherwise("changed"))
    return archive.join(sent, "file_path", "full").select(
        "file_path", status.alias("status"), differ.alias("changed_fields"))


def to_republish(raw: DataFrame, statuses: DataFrame) -> DataFrame:
    """The archive's records of missing and broken files."""
    gone = statuses.where(F.col("status").isin("missing", "broken")).select("file_path")
    return archived_records(raw).join(gone, "file_path", "left_semi")
