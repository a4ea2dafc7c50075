"""Ingest progress over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.operators import records as R
from mailgraph.sources import feed as FD


def ingest_progress(feed: DataFrame) -> DataFrame:
    """Per arrival hour (UTC, empty hours included): rows arrived, rows so
    far, distinct documents so far, share of the feed done and rate.

    Heavy work is two aggregations over the feed (rows per hour, and each
    document's first arrival hour). The hour spine and the running sums
    then run over one row per hour, a table bounded by the feed's time span.
    """
    hourly = feed.select(F.date_trunc("hour", "arrived_at").alias("hour"), "value",
                         "topic", "partition", "offset", "arrived_at")
    per_hour = hourly.groupBy("hour").agg(F.count("*").alias("rows_arrived"))
    docs = R.with_doc_ids(FD.decode_feed(feed))
    first_seen = (docs.groupBy("doc_id").agg(F.min(F.date_trunc("hour", "arrived_at")).alias("hour"))
                  .groupBy("hour").agg(F.count("*").alias("new_docs")))
    spine = per_hour.agg(F.explode(F.sequence(F.min("hour"), F.max("hour"),
                                              F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = (spine.join(per_hour, "hour", "left").join(first_seen, "hour", "left")
             .fillna(0, ["rows_arrived", "new_docs"])
             .withColumn("rows_so_far", F.sum("rows_arrived").over(w))
             .withColumn("docs_so_far", F.sum("new_docs").over(w)))
    total = F.max("rows_so_far").over(Window.partitionBy())
    return table.select(
        "hour", F.col("rows_arrived").cast("long").alias("rows_arrived"),
        F.col("rows_so_far").cast("long").alias("rows_so_far"),
        F.col("docs_so_far").cast("long").alias("docs_so_far"),
        (F.col("rows_so_far") / total).alias("progress"),
        (F.col("rows_arrived") / F.lit(3600.0)).alias("rate_per_s"))
