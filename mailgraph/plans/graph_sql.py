"""Reference SQL (DuckDB dialect) for the stored-edge and graph queries.

Independent statements of what each query returns: PageRank is written as
ten explicit rounds, components as a recursive reachability closure.
"""

WS = r"[\s\x{0b}\x{85}\p{Z}]"

VALID = """
ve AS (
  SELECT * FROM edge_docs
  WHERE src IS NOT NULL AND src <> '' AND dst IS NOT NULL AND dst <> ''
    AND weight IS NOT NULL AND weight > 0
),
v AS (SELECT src AS id FROM ve UNION SELECT dst FROM ve),
e AS (SELECT DISTINCT src, dst FROM ve)"""

DEGREES = """
deg AS (
  SELECT v.id AS email,
         (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
         (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree
  FROM v
)"""


def _pagerank_ctes(links: str, name: str = "pr") -> str:
    parts = [f"{name}0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)"]
    for i in range(1, 11):
        parts.append(
            f"{name}{i} AS (SELECT v.id, 0.15 + 0.85 * coalesce(s.s, 0.0) AS rank FROM v LEFT JOIN "
            f"(SELECT l.dst, sum(r.rank * l.share) AS s FROM {links} l "
            f"JOIN {name}{i - 1} r ON r.id = l.src GROUP BY l.dst) s ON s.dst = v.id)")
    parts.append(
        f"{name} AS (SELECT id AS email, rank * (SELECT count(*) FROM {name}10) / "
        f"(SELECT sum(rank) FROM {name}10) AS pagerank FROM {name}10)")
    return ",\n".join(parts)


LINKS = """
od AS (SELECT src, count(*) AS k FROM e GROUP BY src),
links AS (SELECT e.src, e.dst, 1.0 / od.k AS share FROM e JOIN od USING (src))"""

WLINKS = """
we AS (SELECT src, dst, sum(weight)::DOUBLE AS w FROM ve GROUP BY src, dst),
wod AS (SELECT src, sum(w) AS ws FROM we GROUP BY src),
wlinks AS (SELECT we.src, we.dst, we.w / wod.ws AS share FROM we JOIN wod USING (src))"""

COMPONENTS = """
und AS (SELECT src AS a, dst AS b FROM ve UNION SELECT dst, src FROM ve),
reach(id, c) AS (
  SELECT id, id FROM v
  UNION
  SELECT r.id, u.b FROM reach r JOIN und u ON u.a = r.c
),
comp AS (SELECT id AS email, min(c) AS community_id FROM reach GROUP BY id)"""

METRICS = """
vm AS (
  SELECT d.email, d.in_degree, d.out_degree, d.in_degree + d.out_degree AS total_degree,
         p.pagerank, c.community_id, contains(d.email, 'corvane') AS is_internal
  FROM deg d JOIN pr p USING (email) JOIN comp c USING (email)
),
comms AS (
  SELECT community_id, count(*) AS member_count,
         sum(CASE WHEN is_internal THEN 1 ELSE 0 END) AS internal_member_count,
         max(pagerank) AS max_pagerank,
         count(*) = sum(CASE WHEN is_internal THEN 1 ELSE 0 END) AS all_internal
  FROM vm GROUP BY community_id
)"""

PR_ORDER = ("floor(log10(pagerank)) DESC, "
            "round(pagerank / pow(10, floor(log10(pagerank))), 9) DESC, email")

TOP_EDGES_CTE = """
top_edges AS (
  SELECT CAST(row_number() OVER (ORDER BY weight DESC, src, dst, edge_id) AS INTEGER) AS rank,
         edge_id, src, dst, weight, coalesce(avg_sentiment, 0.0) AS avg_sentiment,
         sample_subject, last_contact_at
  FROM ve ORDER BY weight DESC, src, dst, edge_id LIMIT 120
)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


ALL_METRICS = (VALID, DEGREES, LINKS, _pagerank_ctes("links"), COMPONENTS, METRICS)

VALID_EDGES_SQL = _with(VALID) + "SELECT edge_id, src, dst, weight FROM ve"

VERTICES_SQL = _with(VALID) + "SELECT id AS email FROM v"

DEGREES_SQL = _with(VALID, DEGREES) + (
    "SELECT email, in_degree, out_degree, in_degree + out_degree AS total_degree FROM deg")

PAGERANK_SQL = _with(VALID, LINKS, _pagerank_ctes("links")) + "SELECT * FROM pr"

WEIGHTED_PAGERANK_SQL = _with(VALID, WLINKS, _pagerank_ctes("wlinks")) + "SELECT * FROM pr"

COMPONENTS_SQL = _with(VALID, COMPONENTS) + "SELECT * FROM comp"

VERTEX_METRICS_SQL = _with(*ALL_METRICS) + "SELECT * FROM vm"

COMMUNITIES_SQL = _with(*ALL_METRICS) + "SELECT * FROM comms"

GRAPH_STATS_SQL = _with(*ALL_METRICS) + """
SELECT (SELECT count(*) FROM edge_docs) AS total_edges, (SELECT count(*) FROM vm) AS total_vertices,
       (SELECT count(*) FROM comms) AS total_communities
"""

TOP_PEOPLE_SQL = _with(*ALL_METRICS) + f"""
SELECT CAST(row_number() OVER (ORDER BY {PR_ORDER}) AS INTEGER) AS rank, *
FROM vm ORDER BY {PR_ORDER} LIMIT 100
"""

COMMUNITY_OVERVIEW_SQL = _with(*ALL_METRICS) + """
SELECT CAST(row_number() OVER (ORDER BY member_count DESC, community_id) AS INTEGER) AS rank,
       community_id, member_count, internal_member_count,
       CASE WHEN all_internal THEN 'internal' ELSE 'mixed' END AS scope
FROM comms ORDER BY member_count DESC, community_id LIMIT 10
"""

TOP_EDGES_SQL = _with(VALID, TOP_EDGES_CTE) + "SELECT * FROM top_edges"

RECENT_EDGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_contact_at DESC, edge_id) AS INTEGER) AS rank,
       edge_id, src, dst, weight, last_contact_at, sample_subject
FROM edge_docs WHERE last_contact_at IS NOT NULL
ORDER BY last_contact_at DESC, edge_id LIMIT 5
"""

RELATIONS_OVERVIEW_SQL = _with(VALID, TOP_EDGES_CTE) + """
SELECT count(*) AS n_edges, coalesce(avg(avg_sentiment), 0.0) AS mean_avg_sentiment,
       coalesce(sum(weight), 0) AS total_weight
FROM top_edges WHERE rank <= 30
"""

TOP_PEOPLE_BY_DEGREE_SQL = """
WITH roles AS (
  SELECT src AS email, 0 AS i, 1 AS o FROM edge_docs WHERE src IS NOT NULL
  UNION ALL SELECT dst, 1, 0 FROM edge_docs WHERE dst IS NOT NULL
), c AS (
  SELECT email, sum(i) AS in_degree, sum(o) AS out_degree, sum(i) + sum(o) AS total_degree
  FROM roles GROUP BY email
)
SELECT CAST(row_number() OVER (ORDER BY total_degree DESC, email) AS INTEGER) AS rank,
       email, in_degree, out_degree, total_degree,
       total_degree / (SELECT max(total_degree) FROM c) AS score,
       contains(email, 'corvane') AS is_internal
FROM c ORDER BY total_degree DESC, email LIMIT 40
"""

TOP_SUBGRAPH_SQL = _with(*ALL_METRICS, TOP_EDGES_CTE) + f"""
, nodes AS (SELECT * FROM vm ORDER BY {PR_ORDER} LIMIT 40)
SELECT 'node' AS kind, email, NULL::VARCHAR AS src, NULL::VARCHAR AS dst, NULL::INTEGER AS weight,
       10 + 40 * pagerank / (SELECT max(pagerank) FROM nodes) AS size, NULL::DOUBLE AS width
FROM nodes
UNION ALL
SELECT 'edge', NULL, src, dst, weight, NULL,
       1 + 8 * weight / (SELECT max(weight) FROM top_edges)
FROM top_edges
WHERE src IN (SELECT email FROM nodes) AND dst IN (SELECT email FROM nodes)
"""

EDGE_STORE_AUDIT_SQL = f"""
WITH checks AS (
  SELECT edge_id, src, dst, list_sort(list_filter([
    CASE WHEN src IS NULL OR src = '' OR dst IS NULL OR dst = '' THEN 'missing_end' END,
    CASE WHEN weight IS NULL OR weight <= 0 THEN 'bad_weight' END,
    CASE WHEN src IS DISTINCT FROM lower(regexp_replace(src, '^{WS}+|{WS}+$', '', 'g'))
           OR dst IS DISTINCT FROM lower(regexp_replace(dst, '^{WS}+|{WS}+$', '', 'g')) THEN 'case' END,
    CASE WHEN first_contact_at > last_contact_at
           OR (first_contact_at IS NULL) <> (last_contact_at IS NULL) THEN 'times' END,
    CASE WHEN sentiment_sum IS NOT NULL AND avg_sentiment IS NOT NULL AND weight > 0
          AND abs(avg_sentiment - sentiment_sum / weight) > 1e-6 THEN 'avg' END,
    CASE WHEN src IS NOT NULL AND dst IS NOT NULL
          AND edge_id IS DISTINCT FROM md5(src || '||' || dst) THEN 'id' END
  ], lambda c: c IS NOT NULL)) AS problems
  FROM edge_docs
)
SELECT * FROM checks WHERE len(problems) > 0
"""

WEIGHTED_DEGREES_SQL = _with(VALID) + """
SELECT v.id AS email,
       coalesce((SELECT sum(weight) FROM ve WHERE ve.src = v.id), 0) AS mails_sent,
       coalesce((SELECT sum(weight) FROM ve WHERE ve.dst = v.id), 0) AS mails_received,
       (SELECT count(DISTINCT dst) FROM ve WHERE ve.src = v.id) AS recipients,
       (SELECT count(DISTINCT src) FROM ve WHERE ve.dst = v.id) AS senders
FROM v
"""
