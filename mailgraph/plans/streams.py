"""Job-level queries: streams run to completion over the stored feed, and
batch jobs that write tables. Each call writes into a fresh folder under
the session's checkpoint root and returns the resulting table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from mailgraph.config import PRIMARY_MODEL, SECONDARY_MODEL, scratch_dir, use_utc
from mailgraph.operators import edges as E
from mailgraph.operators import models
from mailgraph.operators import progress as PG
from mailgraph.operators.lineage import cut
from mailgraph.operators import scoring as SC
from mailgraph.operators import trained_scorer as TS
from mailgraph.plans import feed as FP
from mailgraph.plans import jobs as J
from mailgraph.schemas import VERTEX_METRICS_SCHEMA
from mailgraph.sources import store as ST
from mailgraph.sources import tables as TB
from mailgraph.streaming import graph as SG
from mailgraph.streaming import sentiment as SS
from mailgraph.streaming import simple as SM

SEARCHES = ("gas storage contract", "Capacity dispute penalty", "café", "urgent")
RUN_TO_END = {"availableNow": True}
REPLAY_BLOCK = 8 << 20


def _feed_files(spark: SparkSession, base: str) -> dict:
    """The stored feed table, a single file or a folder of them, read as a
    stream of feed files."""
    path = TB.table_path(base, TB.MAIL_FEED)
    if TB.is_folder(spark, path):
        return {"feed_path": path}
    return {"feed_path": base, "file_glob": f"{TB.MAIL_FEED}.parquet"}


def _run_sentiment(spark: SparkSession, base: str) -> str:
    use_utc(spark)
    root = scratch_dir(spark, "sentiment-stream")
    scores = SC.normalize_scores(TB.read_table(spark, base, TB.MODEL_SCORES), model=PRIMARY_MODEL)
    q = SS.run_sentiment_stream(spark, root, f"{root}/_checkpoint", scores=scores,
                                **_feed_files(spark, base), trigger=RUN_TO_END)
    q.awaitTermination()
    return root


def sentiment_stream(spark: SparkSession, base: str) -> DataFrame:
    return SS.read_emails(spark, _run_sentiment(spark, base))


def stream_edges(spark: SparkSession, base: str) -> DataFrame:
    return SS.read_edge_table(spark, _run_sentiment(spark, base))


def write_replay(feed: DataFrame, folder: str, parts: int, block_bytes: int = REPLAY_BLOCK) -> None:
    """Write `feed` as `parts` files in order of arrival, in blocks of about
    `block_bytes` each. Tasks share a file by its blocks, so that a micro-batch
    of one file keeps all cores busy."""
    (feed.repartitionByRange(parts, "arrived_at", "partition", "offset")
     .write.option("parquet.block.size", block_bytes).parquet(folder))


def stream_compaction(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """Replay the feed in `parts` micro-batches, compacting the store on the
    way and at the end; return the email table just as it is then stored."""
    use_utc(spark)
    root = scratch_dir(spark, "compacted-stream")
    write_replay(TB.read_table(spark, base, TB.MAIL_FEED), f"{root}/feed", parts)
    scores = SC.normalize_scores(TB.read_table(spark, base, TB.MODEL_SCORES), model=PRIMARY_MODEL)
    SS.run_sentiment_stream(spark, f"{root}/store", f"{root}/_checkpoint", scores=scores,
                            feed_path=f"{root}/feed", max_files_per_trigger=1, trigger=RUN_TO_END,
                            compact_every=2).awaitTermination()
    SS.compact(spark, f"{root}/store")
    return SS.stored_emails(spark, f"{root}/store")


def batch_counters(spark: SparkSession, base: str) -> DataFrame:
    return SS.read_counters(spark, _run_sentiment(spark, base))


def relationship_graph_stream(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = scratch_dir(spark, "graph-stream")
    checkpoint = f"{root}/_checkpoint"
    q = SG.run_graph_stream(spark, root, checkpoint, **_feed_files(spark, base), trigger=RUN_TO_END)
    q.awaitTermination()
    SG.finish_graph_stream(spark, root, checkpoint)
    return SG.read_graph_edges(spark, root)


def notebook_append_stream(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = scratch_dir(spark, "append-stream")
    q = SM.run_append_stream(spark, f"{root}/emails", f"{root}/_checkpoint",
                             **_feed_files(spark, base), trigger=RUN_TO_END)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/emails")


def stream_dedup_emails(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = scratch_dir(spark, "dedup-stream")
    q = SM.run_dedup_stream(spark, f"{root}/emails", f"{root}/_checkpoint",
                            **_feed_files(spark, base), trigger=RUN_TO_END)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/emails")


def build_email_table(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the keyed email table; return it as written."""
    return J.write_email_table(FP.scored_emails(spark, base), scratch_dir(spark, "emails"))


def write_feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine table of undecodable feed values; return it."""
    use_utc(spark)
    feed = TB.read_table(spark, base, TB.MAIL_FEED)
    return J.write_quarantine(feed, scratch_dir(spark, "quarantine"))


def edge_store_merge(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the feed's edges into the stored edge table."""
    use_utc(spark)
    store = TB.read_table(spark, base, TB.EDGE_DOCS)
    new = E.edge_table(FP.email_edges(spark, base))
    root = scratch_dir(spark, "edge-store")
    return J.upsert_edge_store(store, new, f"{root}/edges", batch_tag=base,
                               ledger=f"{root}/_merged_batches")


def graph_metrics_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Recompute and replace the graph snapshot tables from the stored
    edges; return the vertex metrics written (none when no edge is valid)."""
    use_utc(spark)
    out = scratch_dir(spark, "graph")
    written = J.refresh_graph_metrics(TB.read_table(spark, base, TB.EDGE_DOCS), out)
    if written is None:
        return spark.createDataFrame([], VERTEX_METRICS_SCHEMA)
    return written


def ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return PG.ingest_progress(TB.read_table(spark, base, TB.MAIL_FEED))


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return TB.table_counts(spark, base)


def model_sentiment(spark: SparkSession, base: str,
                    factory=models.keyword_classifier_factory) -> DataFrame:
    """Score every cleaned body with the two-class model of `factory`."""
    return SC.model_sentiment(FP.clean_bodies(spark, base), factory)


def archive_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Build the whole store from the raw archive; return the vertex metrics."""
    scores = FP.normalize_scores(spark, base)
    root = scratch_dir(spark, "store")
    J.backfill(TB.read_table(spark, base, TB.MAIL_RAW), scores, root)
    return ST.read(spark, root, "vertex_metrics")


def edge_store_repair(spark: SparkSession, base: str) -> DataFrame:
    """Repair the stored edge table; return it as written."""
    use_utc(spark)
    root = scratch_dir(spark, "store")
    J.repair_edge_store(TB.read_table(spark, base, TB.EDGE_DOCS), root)
    return ST.read(spark, root, "edges")


def rescore_store(spark: SparkSession, base: str, model: str = SECONDARY_MODEL) -> DataFrame:
    """Store the feed's emails and edges, switch them to `model` and return
    the corrected edge table."""
    root = scratch_dir(spark, "store")
    emails = cut(FP.scored_emails(spark, base))
    ST.publish(spark, root, {"emails": emails, "edges": E.edge_table(
        E.email_edges(SC.with_signed_sentiment(emails)))})
    J.rescore_store(spark, root, FP.normalize_scores(spark, base), model)
    return ST.read(spark, root, "edges")


def fast_sentiment_model(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Train the light scorer on the stored labels, save it to `model_path` (by
    default a new folder), and score every email with the saved model."""
    emails = cut(FP.scored_emails(spark, base).select("doc_id", "clean_body", "sentiment"))
    emails = emails.withColumn("held_out", TS.held_out())
    model = TS.train(emails.where("NOT held_out"))
    if model is not None:
        path = model_path or scratch_dir(spark, "model")
        model.save(path)
        model = PipelineModel.load(path)
    return TS.scored(emails, model).select("doc_id", "held_out", "sentiment", "prob_positive", "predicted")


def mail_copies(spark: SparkSession, base: str) -> DataFrame:
    """Find the copies of each mail and return the edge table that counts
    every mail once."""
    root = scratch_dir(spark, "store")
    J.count_mails_once(cut(FP.scored_signed(spark, base)), root)
    return ST.read(spark, root, "edges")


def merged_people(spark: SparkSession, base: str) -> DataFrame:
    """Rank people, each with all addresses of their mailbox."""
    return J.merge_people(FP.decode_feed(spark, base), scratch_dir(spark, "store"))


def mail_search(spark: SparkSession, base: str, searches=SEARCHES, n: int = 10) -> DataFrame:
    """Index all mail and answer `searches` from the stored index."""
    root = scratch_dir(spark, "store")
    J.index_mail(FP.dedup_emails(spark, base), root)
    return J.search_mail(spark, root, searches, n)
