"""The versioned store and the jobs that replace its tables together."""

import pytest
from pyspark.sql import functions as F

from mailgraph.config import SECONDARY_MODEL, scratch_dir
from mailgraph.operators import edges as E
from mailgraph.operators import trained_scorer as TS
from mailgraph.plans import feed as FP
from mailgraph.plans import jobs, streams
from mailgraph.schemas import STORE_SCHEMAS
from mailgraph.sources import store
from mailgraph.sources import tables as TB


def same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_repair_leaves_nothing_to_repair(spark, odd):
    docs = TB.read_table(spark, odd, TB.EDGE_DOCS)
    root = scratch_dir(spark, "store")
    jobs.repair_edge_store(docs, root)
    repaired, aside = (store.read(spark, root, t) for t in ("edges", "edge_quarantine"))
    assert E.edge_store_audit(repaired).isEmpty()
    same(E.repaired_edges(repaired), repaired)
    assert not aside.isEmpty()
    merged = repaired.agg(F.sum("weight")).first()[0]
    assert merged == docs.exceptAll(aside).agg(F.sum("weight")).first()[0]


def test_rescoring_after_a_failed_run(spark, odd, monkeypatch):
    scores = FP.normalize_scores(spark, odd)
    emails = FP.scored_emails(spark, odd)
    root = scratch_dir(spark, "store")
    store.publish(spark, root, {"emails": emails, "edges": FP.edge_table(spark, odd)})
    before = store.read(spark, root, "edges")
    with monkeypatch.context() as broken:
        broken.setattr(store, "_announce", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.rescore_store(spark, root, scores, SECONDARY_MODEL)
    same(store.read(spark, root, "edges"), before)
    jobs.rescore_store(spark, root, scores, SECONDARY_MODEL)
    once = store.read(spark, root, "edges")
    assert not once.exceptAll(before).isEmpty()
    jobs.rescore_store(spark, root, scores, SECONDARY_MODEL)
    same(store.read(spark, root, "edges"), once)


def test_backfill_of_nothing_has_all_schemas(spark, odd):
    root = scratch_dir(spark, "store")
    jobs.backfill(TB.read_table(spark, odd, TB.MAIL_RAW).limit(0), FP.normalize_scores(spark, odd), root)
    for name in ("emails", "edges", "vertex_metrics", "communities", "graph_stats"):
        written = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/{name}")
        assert written.dtypes == [(f.name, f.dataType.simpleString()) for f in STORE_SCHEMAS[name]]
        assert store.read(spark, root, name).count() == (name == "graph_stats")


def test_trained_scorer_beats_the_most_frequent_label(spark, sf01):
    path = scratch_dir(spark, "model")
    rows = streams.fast_sentiment_model(spark, sf01, path).cache()
    stats = TS.accuracy(rows).first()
    labels = {r.sentiment: r["count"] for r in rows.where("NOT held_out AND sentiment IS NOT NULL")
              .groupBy("sentiment").count().collect()}
    usual = max(labels, key=labels.get)
    base = rows.where("held_out AND sentiment IS NOT NULL").agg(F.avg((F.col("sentiment") == usual).cast("int"))).first()[0]
    assert stats.n_held_out >= 1000 and stats.accuracy > base + 0.03
    assert rows.where("isnull(prob_positive) <> isnull(predicted)").isEmpty()


def test_trained_scorer_without_labels_or_with_one(spark):
    emails = spark.createDataFrame([("a", "good day", "POSITIVE"), ("b", "", None), ("c", "good day", None)],
                                   "doc_id string, clean_body string, sentiment string")
    nothing = TS.scored(emails, TS.train(emails.where("sentiment IS NULL"))).collect()
    assert all(r.prob_positive is None and r.predicted is None for r in nothing)
    got = {r.doc_id: r for r in TS.scored(emails, TS.train(emails)).collect()}
    assert got["a"].predicted == "POSITIVE" and got["a"].prob_positive == got["c"].prob_positive
    assert got["b"].prob_positive is None and got["b"].predicted is None
