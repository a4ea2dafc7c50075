"""Stored-edge and graph queries against independent DuckDB SQL."""

import pytest

from mailgraph.plans import graph as P
from mailgraph.plans import graph_sql as Q
from tests.compare import assert_same_rows, duck

CASES = [
    ("valid_edges", Q.VALID_EDGES_SQL, ()),
    ("edge_store_audit", Q.EDGE_STORE_AUDIT_SQL, ()),
    ("vertices", Q.VERTICES_SQL, ()),
    ("degrees", Q.DEGREES_SQL, ()),
    ("pagerank", Q.PAGERANK_SQL, ()),
    ("weighted_pagerank", Q.WEIGHTED_PAGERANK_SQL, ()),
    ("components", Q.COMPONENTS_SQL, ()),
    ("vertex_metrics", Q.VERTEX_METRICS_SQL, ()),
    ("communities", Q.COMMUNITIES_SQL, ()),
    ("graph_stats", Q.GRAPH_STATS_SQL, ("last_computed_at",)),
    ("top_edges", Q.TOP_EDGES_SQL, ()),
    ("recent_edges", Q.RECENT_EDGES_SQL, ()),
    ("top_people", Q.TOP_PEOPLE_SQL, ()),
    ("top_people_by_degree", Q.TOP_PEOPLE_BY_DEGREE_SQL, ()),
    ("community_overview", Q.COMMUNITY_OVERVIEW_SQL, ()),
    ("top_subgraph", Q.TOP_SUBGRAPH_SQL, ()),
    ("relations_overview", Q.RELATIONS_OVERVIEW_SQL, ()),
    ("weighted_degrees", Q.WEIGHTED_DEGREES_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, ignore):
    base = request.getfixturevalue(which)
    df = getattr(P, name)(spark, base)
    assert_same_rows(df, duck(base, sql), ignore=ignore, rel=1e-7)
