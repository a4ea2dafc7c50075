"""Stream jobs: final tables equal the batch definitions, independent of
how the feed is cut into micro-batches, of restarts and of re-delivery."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailgraph.operators import scoring as SC
from mailgraph.plans import feed as FP
from mailgraph.plans import streams as P
from mailgraph.plans import streams_sql as Q
from mailgraph.sources import tables as TB
from mailgraph.streaming import graph as SG
from mailgraph.streaming import sentiment as SS
from mailgraph.streaming import simple as SM
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name,sql,ignore", [
    ("sentiment_stream", Q.SENTIMENT_STREAM_SQL, ("ingested_at",)),
    ("stream_compaction", Q.SENTIMENT_STREAM_SQL, ("ingested_at",)),
    ("stream_edges", Q.STREAM_EDGES_SQL, ()),
    ("relationship_graph_stream", Q.RELATIONSHIP_GRAPH_STREAM_SQL, ()),
    ("notebook_append_stream", Q.NOTEBOOK_APPEND_STREAM_SQL, ()),
])
def test_stream_queries_match_reference_sql(spark, odd, name, sql, ignore):
    assert_same_rows(getattr(P, name)(spark, odd), duck(odd, sql), ignore=ignore, rel=1e-7)


def _in_several_files(spark, base, folder):
    """The tables that streams read, each as a folder of files."""
    for table in (TB.MAIL_FEED, TB.MODEL_SCORES):
        TB.read_table(spark, base, table).repartition(3).write.parquet(TB.table_path(str(folder), table))
    return str(folder)


@pytest.mark.parametrize("name,sql,ignore", [
    ("sentiment_stream", Q.SENTIMENT_STREAM_SQL, ("ingested_at",)),
    ("relationship_graph_stream", Q.RELATIONSHIP_GRAPH_STREAM_SQL, ()),
    ("notebook_append_stream", Q.NOTEBOOK_APPEND_STREAM_SQL, ()),
])
def test_streams_read_a_feed_of_several_files(spark, odd, tmp_path, name, sql, ignore):
    base = _in_several_files(spark, odd, tmp_path)
    assert_same_rows(getattr(P, name)(spark, base), duck(odd, sql), ignore=ignore, rel=1e-7)


def test_dedup_stream_reads_a_feed_of_several_files(spark, odd, tmp_path):
    got = P.stream_dedup_emails(spark, _in_several_files(spark, odd, tmp_path))
    wanted = {r.doc_id for r in FP.dedup_emails(spark, odd).select("doc_id").collect()}
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert wanted and len(ids) == len(wanted) and set(ids) == wanted


def test_a_replayed_file_can_be_shared_by_tasks(spark, tmp_path):
    # made-up feed rows of 3 MB in all
    feed = spark.range(3000).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS arrived_at",
        "'k' AS key", "repeat(sha2(string(id), 256), 16) AS value")
    P.write_replay(feed, str(tmp_path / "feed"), 2, P.REPLAY_BLOCK // 32)
    files = [pq.ParquetFile(f) for f in (tmp_path / "feed").glob("*.parquet")]
    assert len(files) == 2 and all(f.num_row_groups >= 3 for f in files)
    assert sum(f.metadata.num_rows for f in files) == 3000


def _split_feed(base, folder, n_parts):
    """Write the feed as n parquet files in arrival order (a stand-in for a
    topic read in several micro-batches)."""
    table = pq.read_table(TB.table_path(base, TB.MAIL_FEED)).sort_by(
        [("arrived_at", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + n_parts - 1) // n_parts
    paths = []
    for i in range(n_parts):
        part = table.slice(i * step, step)
        path = os.path.join(folder, f"feed-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_sentiment_stream_is_cut_restart_and_replay_safe(spark, odd, tmp_path):
    staged = str(tmp_path / "staged")
    paths = _split_feed(odd, staged, 6)
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    root = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    scores = SC.normalize_scores(TB.read_table(spark, odd, TB.MODEL_SCORES))
    run = dict(scores=scores, feed_path=feed_dir, max_files_per_trigger=1,
               trigger={"availableNow": True})
    for p in paths[:3]:
        shutil.copy(p, feed_dir)
    SS.run_sentiment_stream(spark, root, ckpt, **run).awaitTermination()
    # Restart on the same checkpoint with the rest of the feed, plus a file
    # delivered a second time under another name (at-least-once input).
    for p in paths[3:]:
        shutil.copy(p, feed_dir)
    shutil.copy(paths[1], os.path.join(feed_dir, "feed-again.parquet"))
    SS.run_sentiment_stream(spark, root, ckpt, **run).awaitTermination()
    counters = SS.read_counters(spark, root)
    assert counters.count() == 7
    assert_same_rows(SS.read_edge_table(spark, root), duck(odd, Q.STREAM_EDGES_SQL), rel=1e-7)
    assert_same_rows(SS.read_emails(spark, root), duck(odd, Q.SENTIMENT_STREAM_SQL),
                     ignore=("ingested_at",))
    # Reading the whole feed again with a fresh checkpoint changes nothing.
    SS.run_sentiment_stream(spark, root, str(tmp_path / "ckpt2"), **run).awaitTermination()
    assert_same_rows(SS.read_edge_table(spark, root), duck(odd, Q.STREAM_EDGES_SQL), rel=1e-7)


def test_graph_stream_multi_batch(spark, odd, tmp_path):
    feed_dir = str(tmp_path / "feed")
    _split_feed(odd, feed_dir, 5)
    root = str(tmp_path / "out")
    q = SG.run_graph_stream(spark, root, str(tmp_path / "ckpt"), feed_path=feed_dir,
                            recompute_every=2, max_files_per_trigger=1,
                            trigger={"availableNow": True})
    q.awaitTermination()
    SG.finish_graph_stream(spark, root)
    assert_same_rows(SG.read_graph_edges(spark, root), duck(odd, Q.RELATIONSHIP_GRAPH_STREAM_SQL))
    from mailgraph.plans.jobs import read_snapshot
    metrics = read_snapshot(spark, f"{root}/graph", "vertex_metrics")
    assert metrics.count() > 0


def test_dedup_stream_keeps_one_delivery_per_doc(spark, odd, tmp_path):
    feed_dir = str(tmp_path / "feed")
    paths = _split_feed(odd, feed_dir, 4)
    shutil.copy(paths[0], os.path.join(feed_dir, "feed-again.parquet"))
    out = str(tmp_path / "out")
    SM.run_dedup_stream(spark, out, str(tmp_path / "ckpt"), feed_path=feed_dir,
                        max_files_per_trigger=1, trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(out)
    from mailgraph.plans import feed as FP
    from mailgraph.operators import records as R
    decoded = R.with_doc_ids(FP.decode_feed(spark, odd))
    assert got.count() == got.select("doc_id").distinct().count()
    assert got.select("doc_id").distinct().count() == decoded.select("doc_id").distinct().count()
    cols = [c for c in got.columns]
    assert got.select(*cols).exceptAll(decoded.select(*cols)).isEmpty()


def test_append_stream_restart_adds_no_row_twice(spark, odd, tmp_path):
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    paths = _split_feed(odd, str(tmp_path / "staged"), 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, p in enumerate(paths):
        shutil.copy(p, feed_dir)
        SM.run_append_stream(spark, out, ckpt, feed_path=feed_dir,
                             trigger={"availableNow": True}).awaitTermination()
    assert_same_rows(spark.read.parquet(out), duck(odd, Q.NOTEBOOK_APPEND_STREAM_SQL))


def test_source_progress_reports_rows(spark, odd, tmp_path):
    from mailgraph.streaming import logs as L
    feed_dir = str(tmp_path / "feed")
    _split_feed(odd, feed_dir, 2)
    q = SM.run_append_stream(spark, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                             feed_path=feed_dir, trigger={"availableNow": True})
    q.awaitTermination()
    rows = L.source_progress(spark, q).collect()
    assert len(rows) == 1 and rows[0].end_offset is not None


def test_a_compacted_store_continues_exactly(spark, odd, tmp_path, monkeypatch):
    paths = _split_feed(odd, str(tmp_path / "staged"), 4)
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    root, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    scores = SC.normalize_scores(TB.read_table(spark, odd, TB.MODEL_SCORES))
    run = dict(scores=scores, feed_path=feed_dir, max_files_per_trigger=1,
               trigger={"availableNow": True})

    def state():
        return (sorted(map(str, SS.read_emails(spark, root).collect())),
                sorted(map(str, SS.read_edge_table(spark, root).collect())))

    for p in paths[:2]:
        shutil.copy(p, feed_dir)
    SS.run_sentiment_stream(spark, root, ckpt, **run).awaitTermination()
    before = state()
    # a compaction that fails half-way changes nothing and can be repeated
    with monkeypatch.context() as m:
        m.setattr(SS.edge_log, "latest", lambda *a, **k: spark.range(1).select(F.raise_error(F.lit("full"))))
        with pytest.raises(Exception, match="full"):
            SS.compact(spark, root)
    assert state() == before
    SS.compact(spark, root)
    assert state() == before
    # the stream goes on, also with a file that it had before the compaction
    shutil.copy(paths[0], os.path.join(feed_dir, "feed-again.parquet"))
    for p in paths[2:]:
        shutil.copy(p, feed_dir)
    SS.run_sentiment_stream(spark, root, ckpt, compact_every=2, **run).awaitTermination()
    edges, emails = duck(odd, Q.STREAM_EDGES_SQL), duck(odd, Q.SENTIMENT_STREAM_SQL)
    assert_same_rows(SS.read_edge_table(spark, root), edges, rel=1e-7)
    assert_same_rows(SS.read_emails(spark, root), emails, ignore=("ingested_at",))
    SS.compact(spark, root)
    stored = SS.stored_emails(spark, root)
    assert_same_rows(stored, emails, ignore=("ingested_at",))
    assert_same_rows(SS.stored_edges(spark, root), edges, rel=1e-7)
    SS.compact(spark, root)
    assert SS.stored_emails(spark, root).inputFiles() == stored.inputFiles()


def test_compaction_around_replays_and_unfinished_batches(spark, tmp_path, monkeypatch):
    scores = spark.createDataFrame([], "doc_key string, model string, sentiment string, score double")
    root = str(tmp_path / "store")

    def edges():
        return {r.dst[0]: r.weight for r in SS.read_edge_table(spark, root).collect()}

    first, second = _mails(spark, 0, [("m1", "b@x.example")]), _mails(spark, 1, [("m1", "c@x.example")])
    SS.process_batch(first, 0, root, "r", scores)
    # a batch that stopped before its edges were written is not compacted
    with monkeypatch.context() as m:
        m.setattr(SS.edge_log, "update", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            SS.process_batch(second, 1, root, "r", scores)
    SS.compact(spark, root)
    assert edges() == {"b": 1}
    SS.process_batch(second, 1, root, "r", scores)
    assert edges() == {"c": 1}
    SS.compact(spark, root)
    SS.process_batch(second, 1, root, "r", scores)  # replayed after the compaction
    SS.process_batch(first, 2, root, "r", scores)   # an old delivery comes again
    assert edges() == {"c": 1} and SS.read_emails(spark, root).count() == 1
    # a new stream under the old name starts with batch 0 again
    SS.process_batch(_mails(spark, 5, [("m1", "d@x.example"), ("m2", "b@x.example")]), 0, root, "r", scores)
    assert edges() == {"d": 1, "b": 1}
    SS.compact(spark, root)
    assert SS.stored_emails(spark, root).count() == 2 and SS.stored_edges(spark, root).count() == 2


def _mails(spark, day, mails):
    # made-up mail: (message id, recipients), all from one sender
    import datetime
    import json
    from mailgraph.schemas import FEED_SCHEMA
    return spark.createDataFrame(
        [("t", 0, 10 * day + j, datetime.datetime(2001, 5, 1 + day), "k", json.dumps(
            {"message_id": m, "file_path": m, "sender": "a@x.example", "to": to}))
         for j, (m, to) in enumerate(mails)], FEED_SCHEMA)


def test_streams_survive_a_first_batch_without_records(spark, tmp_path):
    from mailgraph.schemas import FEED_SCHEMA
    from mailgraph.streaming import graph, sentiment
    import datetime
    now = datetime.datetime(2001, 5, 1)
    values = ["not json", '{"file_path":"a/1","sender":"a@x.example","to":"b@x.example"}',
              '{"message_id":"m","file_path":"a/1","sender":"a@x.example","to":"b@x.example"}']
    batches = [spark.createDataFrame([("t", 0, i, now, "k", v)], FEED_SCHEMA)
               for i, v in enumerate(values)]
    scores = spark.createDataFrame([], "doc_key string, model string, sentiment string, score double")
    mail, contacts = str(tmp_path / "mail"), str(tmp_path / "graph")
    assert sentiment.read_emails(spark, mail).count() == 0
    for i, (batch, n_emails, n_edges) in enumerate(zip(batches, (0, 1, 2), (0, 0, 1))):
        sentiment.process_batch(batch, i, mail, "r", scores)
        graph.process_batch(batch, i, contacts, "r", recompute_every=1)
        assert sentiment.read_emails(spark, mail).count() == n_emails
        assert sentiment.read_edge_table(spark, mail).count() == min(n_emails, 1)
        assert graph.read_graph_edges(spark, contacts).count() == n_edges


def test_a_later_delivery_moves_its_edges(spark, tmp_path):
    scores = spark.createDataFrame([], "doc_key string, model string, sentiment string, score double")

    mail, contacts = str(tmp_path / "mail"), str(tmp_path / "graph")
    steps = [([("m1", "b@x.example"), ("m2", "b@x.example, c@x.example")], {"b": 2, "c": 1}),
             ([("m2", "d@x.example")], {"b": 1, "d": 1}),
             ([("m1", "d@x.example"), ("m3", "c@x.example")], {"c": 1, "d": 2})]
    for i, (mails, want) in enumerate(steps):
        SS.process_batch(_mails(spark, i, mails), i, mail, "r", scores)
        SG.process_batch(_mails(spark, i, mails), i, contacts, "r", recompute_every=100)
        for edges in (SS.read_edge_table(spark, mail), SG.read_graph_edges(spark, contacts)):
            assert {r.dst[0]: r.weight for r in edges.collect()} == want
            assert all("/edges/" in path for path in edges.inputFiles())
