"""Graph algorithms on built graphs against brute-force Python versions,
and the heavy-source PageRank path against the reference SQL."""

import random

import pytest
from pyspark.sql import functions as F

from mailgraph.operators import graph as G
from mailgraph.plans import graph as P
from mailgraph.plans import graph_sql as Q
from tests.compare import assert_same_rows, duck


def _edges_df(spark, pairs):
    rows = [(f"id{i}", s, d, 1) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, "edge_id string, src string, dst string, weight int")


def _components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def _pagerank_brute(pairs, iterations=10, reset=0.15):
    edges = sorted(set(pairs))
    verts = sorted({v for e in edges for v in e})
    out = {v: 0 for v in verts}
    for s, _ in edges:
        out[s] += 1
    rank = {v: 1.0 for v in verts}
    for _ in range(iterations):
        acc = {v: 0.0 for v in verts}
        for s, d in edges:
            acc[d] += rank[s] / out[s]
        rank = {v: reset + (1 - reset) * acc[v] for v in verts}
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


GRAPHS = {
    "path": [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)],
    "reversed_path": [(f"n{i + 1:02d}", f"n{i:02d}") for i in range(40)],
    "stars_and_loops": [("hub", f"leaf{i}") for i in range(30)]
                       + [("Hub", "hub"), ("solo", "solo"), ("a", "b"), ("b", "a"), ("c", "c")],
    "random": [(f"v{random.Random(7).randint(0, 60)}", f"v{random.Random(i).randint(0, 60)}")
               for i in range(120)],
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_components_match_union_find(spark, name):
    pairs = GRAPHS[name]
    got = {r.email: r.community_id for r in
           G.connected_components(_edges_df(spark, pairs)).collect()}
    assert got == _components_brute(pairs)


@pytest.mark.parametrize("name", sorted(GRAPHS))
@pytest.mark.parametrize("split", [None, 2])
def test_pagerank_matches_brute_force(spark, name, split):
    pairs = GRAPHS[name]
    got = {r.email: r.pagerank for r in
           G.pagerank(_edges_df(spark, pairs), source_split=split).collect()}
    want = _pagerank_brute(pairs)
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], rel=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_source_path_matches_reference_sql(spark, request, which):
    base = request.getfixturevalue(which)
    valid = P.valid_edges(spark, base)
    assert_same_rows(G.pagerank(valid, source_split=3), duck(base, Q.PAGERANK_SQL), rel=1e-7)
    assert_same_rows(G.weighted_pagerank(valid, source_split=3),
                     duck(base, Q.WEIGHTED_PAGERANK_SQL), rel=1e-7)


def test_a_hub_is_split_over_tasks(spark):
    pairs = spark.range(60_000).selectExpr(
        "IF(id % 10 = 0, concat('n', id), 'hub') AS x", "concat('leaf', id) AS y").repartition(8)
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        # the largest y keeps that column in the rows that move
        per_task = (G._smallest(pairs, "x", "y", "least").groupBy(F.spark_partition_id())
                    .agg(F.count("*").alias("count"), F.max("y"), F.max("least")).collect())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r["count"] for r in per_task) == 60_000
    assert max(r["count"] for r in per_task) < 30_000
