"""Append-only and de-duplicating feed streams with file sinks.

Both use Spark's parquet file sink with a checkpoint, which commits each
micro-batch exactly once: a restart adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mailgraph.functions.dates import iso_millis, record_time
from mailgraph.operators import records as R
from mailgraph.schemas import RECORD_FIELDS
from mailgraph.sources import feed as FD
from mailgraph.streaming import logs as L


def run_append_stream(spark: SparkSession, out: str, checkpoint: str,
                      feed_path: str | None = None, kafka: dict | None = None,
                      max_files_per_trigger: int | None = None,
                     file_glob: str | None = None,
                      trigger: dict | None = None):
    """Append every decodable record with a constant 'neutral' sentiment and
    an ISO send time (repeats kept)."""
    stream = L.feed_stream(spark, feed_path, kafka, max_files_per_trigger, file_glob)
    rows = FD.decode_feed(stream).select(
        "topic", "partition", "offset", *RECORD_FIELDS,
        iso_millis(record_time("sent_at")).alias("sent_at_iso"),
        F.lit("neutral").alias("sentiment"))
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(out))


def run_dedup_stream(spark: SparkSession, out: str, checkpoint: str,
                     feed_path: str | None = None, kafka: dict | None = None,
                     lateness: str | None = None, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None,
                     trigger: dict | None = None):
    """One delivery per doc_id over the whole stream.

    Seen doc ids live in the checkpointed state store, so a repeat is
    dropped in later micro-batches and after restarts. With `lateness`
    (e.g. '7 days') state is bounded by a watermark on arrival time and a
    repeat later than the bound may pass again; without it state grows
    with the number of distinct documents.
    """
    stream = L.feed_stream(spark, feed_path, kafka, max_files_per_trigger, file_glob)
    keyed = R.with_doc_ids(FD.decode_feed(stream))
    if lateness:
        deduped = (keyed.withWatermark("arrived_at", lateness)
                   .dropDuplicatesWithinWatermark(["doc_id"]))
    else:
        deduped = keyed.dropDuplicates(["doc_id"])
    rows = deduped.select("doc_id", *RECORD_FIELDS, "arrived_at", "partition", "offset")
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start(out))
