"""The relationship-graph stream: to-only contact edges from the feed, the
edge store kept current, and graph metrics refreshed every k micro-batches.

Per micro-batch the decoded records with a non-blank message id give the
deliveries and contacts that are logged (latest delivery per message id
within the batch), and the edges of all pairs they touch are written anew.
Edges count the latest delivery of each message over all batches, so a
message counts once despite redelivery, replay or restart. Graph metrics are recomputed after the first micro-batch, every
`recompute_every`-th one, and once more when the run ends. Errors
propagate and stop the query instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.functions.dates import record_time
from mailgraph.functions.text import strip_ws
from mailgraph.operators import edges as E
from mailgraph.operators import records as R
from mailgraph.plans.jobs import refresh_graph_metrics
from mailgraph.schemas import FEED_SCHEMA, RECORD_SCHEMA
from mailgraph.sources import feed as FD
from mailgraph.sources.tables import path_exists
from mailgraph.streaming import edge_log
from mailgraph.streaming import logs as L

DELIVERY = list(R.DELIVERY_ORDER)
DELIVERY_LOG = T.StructType([RECORD_SCHEMA["message_id"], *(FEED_SCHEMA[c] for c in DELIVERY)])


def _contacts(latest: DataFrame) -> DataFrame:
    return E.email_edges_to_only(latest, carry=DELIVERY).withColumn("sent_at", record_time("sent_at"))


def _edges(contacts: DataFrame) -> DataFrame:
    return E.finish_edges(E.edge_partials(
        contacts, order_cols=("sent_at", "message_id", "position"), sentiment=None), sentiment=False)


def contact_log(spark: SparkSession) -> T.StructType:
    return _contacts(spark.createDataFrame([], T.StructType([
        *RECORD_SCHEMA.fields, *(FEED_SCHEMA[c] for c in DELIVERY)]))).schema


def read_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    """The to-only edge store as of the last completed micro-batch."""
    empty = spark.createDataFrame([], contact_log(spark))
    return edge_log.read(spark, root, _edges(empty).schema)


def process_batch(batch: DataFrame, batch_id: int, root: str, run: str,
                  recompute_every: int) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        decoded = FD.decode_feed(batch)
        kept = decoded.where(F.col("message_id").isNotNull()
                             & (strip_ws("message_id") != ""))
        latest = R.keep_latest(kept, "message_id").persist()
        L.write_batch(latest.select(*DELIVERY_LOG.names), root, L.DELIVERIES, run, batch_id)
        L.write_batch(_contacts(latest), root, L.CONTACTS, run, batch_id)
        edge_log.update(latest, L.read_log(spark, root, L.CONTACTS, contact_log(spark)),
                        L.read_log(spark, root, L.DELIVERIES, DELIVERY_LOG),
                        "message_id", "position", _edges, root, run, batch_id)
        latest.unpersist()
        refresh = batch_id % recompute_every == 0
        if refresh:
            refresh_graph_metrics(read_graph_edges(spark, root), f"{root}/graph")
        _mark(spark, root, run, batch_id, refresh)
    finally:
        batch.unpersist()


def _mark(spark: SparkSession, root: str, run: str, batch_id: int, refreshed: bool) -> None:
    """Append whether this batch's edges are in the graph snapshot."""
    spark.createDataFrame([(run, int(batch_id), bool(refreshed))],
                          "run string, batch_id long, refreshed boolean").coalesce(1).write \
        .mode("append").parquet(f"{root}/_graph_state")


def run_graph_stream(spark: SparkSession, root: str, checkpoint: str,
                     feed_path: str | None = None, kafka: dict | None = None,
                     recompute_every: int = 10, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None,
                     trigger: dict | None = None):
    """Start the graph stream (trigger every 10 s by default, graph metrics
    every `recompute_every` micro-batches). Returns the StreamingQuery."""
    run = L.run_tag(checkpoint)
    stream = L.feed_stream(spark, feed_path, L.from_earliest(kafka), max_files_per_trigger, file_glob)

    def handle(batch, batch_id):
        process_batch(batch, batch_id, root, run, recompute_every)

    return L.start(stream, handle, checkpoint, trigger or {"processingTime": "10 seconds"})


def finish_graph_stream(spark: SparkSession, root: str, checkpoint: str | None = None) -> None:
    """Final graph refresh once the stream has stopped, unless the last
    micro-batch of the run (of `checkpoint`, when given) already refreshed
    the snapshot."""
    latest = None
    if path_exists(spark, f"{root}/_graph_state"):
        marks = spark.read.parquet(f"{root}/_graph_state")
        if checkpoint:
            marks = marks.where(F.col("run") == L.run_tag(checkpoint))
        latest = marks.orderBy(F.col("batch_id").desc(), F.col("refreshed").asc()).first()
    if latest is None or not latest["refreshed"]:
        refresh_graph_metrics(read_graph_edges(spark, root), f"{root}/graph")
