"""The sentiment stream: decode, quarantine, key and de-duplicate mail,
clean and score it, upsert the email table and update the edge table.

Per micro-batch (one persisted batch, a handful of actions):
  quarantine   undecodable values with their feed position
  emails       latest delivery per doc_id within the batch, scored
  contacts     the batch's sender-to-recipient rows, with the delivery key
  edges        the new state of each sender-recipient pair it touches
  counters     rows read / after dedup / contacts built / upserts written

The email table is the latest delivery per doc_id over all batches. The
edge table counts the contacts of exactly those deliveries, so a document
counts once however often it is delivered, replayed or re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.config import PRIMARY_MODEL
from mailgraph.operators import edges as E
from mailgraph.operators.lineage import cut
from mailgraph.operators import records as R
from mailgraph.operators import scoring as SC
from mailgraph.schemas import FEED_SCHEMA, SCORED_EMAIL_COLUMNS, SCORED_EMAIL_SCHEMA
from mailgraph.sources import feed as FD
from mailgraph.streaming import edge_log
from mailgraph.streaming import logs as L

DELIVERY = list(R.DELIVERY_ORDER)
EMAIL_LOG = T.StructType([*SCORED_EMAIL_SCHEMA.fields, *(FEED_SCHEMA[c] for c in DELIVERY)])
COUNTER_LOG = "rows_read long, rows_deduped long, edges_built long, upserts long"


def contact_log(spark: SparkSession) -> T.StructType:
    emails = spark.createDataFrame([], EMAIL_LOG)
    return E.email_edges(SC.with_signed_sentiment(emails), carry=DELIVERY).schema


def edge_schema(spark: SparkSession) -> T.StructType:
    return E.edge_table(spark.createDataFrame([], contact_log(spark))).schema


def _logs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All logged contacts and email deliveries."""
    return (L.read_log(spark, root, L.CONTACTS, contact_log(spark)),
            L.read_log(spark, root, L.EMAILS, EMAIL_LOG))


def process_batch(batch: DataFrame, batch_id: int, root: str, run: str,
                  scores: DataFrame | None, scorer=None) -> None:
    """Handle one micro-batch of feed rows. Empty batches are skipped."""
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        L.write_batch(FD.feed_quarantine(batch), root, L.QUARANTINE, run, batch_id)
        latest = R.keep_latest(R.with_doc_ids(FD.decode_feed(batch)), "doc_id").persist()
        if scorer is not None:
            emails = scorer(latest).join(latest.select("doc_id", *DELIVERY), "doc_id")
        else:
            # only this batch's scores go into the join
            ids = latest.select(F.col("doc_id").alias("doc_key"))
            emails = SC.scored_emails(latest, scores.join(ids, "doc_key", "left_semi"),
                                      carry=DELIVERY)
        emails = emails.persist()
        L.write_batch(emails, root, L.EMAILS, run, batch_id)
        contacts = E.email_edges(SC.with_signed_sentiment(emails), carry=DELIVERY).persist()
        L.write_batch(contacts, root, L.CONTACTS, run, batch_id)
        edge_log.update(emails, *_logs(batch.sparkSession, root), "doc_id", "dst", E.edge_table,
                        root, run, batch_id)
        n_emails = emails.count()
        counters = batch.sparkSession.createDataFrame(
            [(batch.count(), n_emails, contacts.count(), n_emails)],
            COUNTER_LOG)
        L.write_batch(counters, root, L.COUNTERS, run, batch_id)
        contacts.unpersist()
        emails.unpersist()
        latest.unpersist()
    finally:
        batch.unpersist()


def run_sentiment_stream(spark: SparkSession, root: str, checkpoint: str,
                         scores: DataFrame | None = None, feed_path: str | None = None,
                         kafka: dict | None = None, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None,
                         trigger: dict | None = None, scorer=None,
                         compact_every: int | None = None):
    """Start the sentiment stream. Pass normalized `scores` (a scorer's
    stored output) or a `scorer` function (dedup rows -> scored rows). With
    `compact_every` the store is compacted after every so many micro-batches.
    Returns the StreamingQuery; with trigger availableNow it ends by itself."""
    run = L.run_tag(checkpoint)
    if scores is not None:
        scores = cut(scores.where(F.col("model") == PRIMARY_MODEL))
    stream = L.feed_stream(spark, feed_path, L.from_earliest(kafka), max_files_per_trigger, file_glob)

    def handle(batch, batch_id):
        process_batch(batch, batch_id, root, run, scores, scorer)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, root)

    return L.start(stream, handle, checkpoint, trigger or {"processingTime": "15 seconds"})


def read_emails(spark: SparkSession, root: str) -> DataFrame:
    """The email table: latest delivery per doc_id over all micro-batches."""
    log = L.read_log(spark, root, L.EMAILS, EMAIL_LOG)
    return R.keep_latest(log, "doc_id").select(*SCORED_EMAIL_COLUMNS)


def read_edge_table(spark: SparkSession, root: str) -> DataFrame:
    """The cumulative edge table as of the last completed micro-batch."""
    return edge_log.read(spark, root, edge_schema(spark))


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    return L.read_log(spark, root, L.COUNTERS, T.StructType.fromDDL(COUNTER_LOG))


def compact(spark: SparkSession, root: str) -> None:
    """Store each email and each edge once: the latest delivery per document,
    the contacts of exactly those deliveries, and the edge table.

    The stream may be running. Only completed micro-batches are compacted;
    readers and the stream itself switch to the result at once, and go on with
    the logs of later batches. A compaction that fails changes nothing and can
    be repeated; without new batches a further one has nothing to do.
    """
    # known before the logs are read: what is written later stays in the logs
    done = L.completed(spark, root, L.COUNTERS)
    if not done or L.is_compacted(spark, root, done):
        return
    emails = L.read_log(spark, root, L.EMAILS, EMAIL_LOG, upto=done)
    contacts = L.read_log(spark, root, L.CONTACTS, contact_log(spark), upto=done)
    L.publish_compaction(spark, root, done, {
        L.EMAILS: R.keep_latest(emails, "doc_id"),
        L.CONTACTS: edge_log.current_contacts(contacts, emails, "doc_id", "dst"),
        edge_log.EDGES: edge_log.latest(spark, root, edge_schema(spark), upto=done)})


def stored_emails(spark: SparkSession, root: str) -> DataFrame:
    """The email table just as the last compaction stored it."""
    return L.read_compacted(spark, root, L.EMAILS).select(*SCORED_EMAIL_COLUMNS)


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edge table just as the last compaction stored it."""
    return L.read_compacted(spark, root, edge_log.EDGES).select(*edge_schema(spark).names)
