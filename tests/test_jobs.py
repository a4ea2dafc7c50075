"""Batch jobs that write tables, progress and counts."""

import pytest

from mailgraph.plans import feed_sql as FQ
from mailgraph.plans import graph_sql as GQ
from mailgraph.plans import streams as P
from mailgraph.plans import streams_sql as Q
from mailgraph.plans.jobs import read_snapshot, refresh_graph_metrics, upsert_edge_store
from mailgraph.sources import tables as TB
from tests.compare import assert_same_rows, duck

CASES = [
    ("edge_store_merge", Q.EDGE_STORE_MERGE_SQL, ()),
    ("ingest_progress", Q.INGEST_PROGRESS_SQL, ()),
    ("table_counts", Q.TABLE_COUNTS_SQL, ()),
    ("graph_metrics_refresh", GQ.VERTEX_METRICS_SQL, ()),
    ("build_email_table", FQ.SCORED_EMAILS_SQL, ("ingested_at",)),
    ("write_feed_quarantine", FQ.FEED_QUARANTINE_SQL, ()),
    ("edge_store_repair", Q.REPAIRED_EDGES_SQL, ()),
    ("rescore_store", Q.RESCORED_EDGES_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, ignore):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(P, name)(spark, base), duck(base, sql), ignore=ignore, rel=1e-7)


def test_table_counts_missing_table_is_zero(spark, tmp_path):
    rows = {r.table_name: r.n_rows for r in TB.table_counts(spark, str(tmp_path)).collect()}
    assert rows == {name: 0 for name in TB.STORED_TABLES}


def test_ingest_progress_laws(spark, odd):
    rows = P.ingest_progress(spark, odd).orderBy("hour").collect()
    progress = [r.progress for r in rows]
    assert progress == sorted(progress) and progress[-1] == pytest.approx(1.0)


def test_edge_store_merge_runs_each_batch_once(spark, odd, tmp_path):
    store = TB.read_table(spark, odd, TB.EDGE_DOCS)
    from mailgraph.plans import feed as FP
    from mailgraph.operators import edges as E
    new = E.edge_table(FP.email_edges(spark, odd))
    out, ledger = str(tmp_path / "edges"), str(tmp_path / "ledger")
    first = upsert_edge_store(store, new, out, "batch-1", ledger).collect()
    again = upsert_edge_store(store, new, out, "batch-1", ledger).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_graph_refresh_replaces_snapshot_and_skips_empty(spark, odd, tmp_path):
    edges = TB.read_table(spark, odd, TB.EDGE_DOCS)
    out = str(tmp_path / "graph")
    refresh_graph_metrics(edges, out)
    n_first = read_snapshot(spark, out, "vertex_metrics").count()
    # A smaller store replaces the snapshot: people no longer present vanish.
    smaller = edges.orderBy("edge_id").limit(20)
    refresh_graph_metrics(smaller, out)
    n_second = read_snapshot(spark, out, "vertex_metrics").count()
    assert 0 < n_second < n_first
    assert read_snapshot(spark, out, "graph_stats").first().total_edges == 20
    # No valid edge: nothing written, previous snapshot stays.
    assert refresh_graph_metrics(edges.where("weight < 0"), out) is None
    assert read_snapshot(spark, out, "vertex_metrics").count() == n_second
