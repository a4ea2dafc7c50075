"""Reference SQL (DuckDB dialect) for the dashboard read queries."""

from mailgraph.plans import feed_sql as FQ
from mailgraph.plans import graph_sql as GQ

WS = FQ.WS
PERSON_A = "toren.quellbrook@corvane.example"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _squeeze(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def _title(x: str) -> str:
    chars = f"string_split({x}, '')"
    letter = "(upper({c}) <> lower({c}))"
    return (f"array_to_string(list_transform({chars}, lambda ch, i: CASE WHEN "
            f"{letter.format(c='ch')} AND (i = 1 OR NOT {letter.format(c=f'{chars}[i - 1]')}) "
            f"THEN upper(ch) ELSE lower(ch) END), '')")


def _name_from_address(x: str) -> str:
    local = _squeeze(f"translate(split_part(coalesce({x}, ''), '@', 1), '._-', '   ')")
    return f"(CASE WHEN {local} = '' THEN 'Unknown' ELSE {_title(local)} END)"


def _folder_name(x: str) -> str:
    parts = (f"list_filter(list_transform(string_split(replace({x}, '\\', '/'), '/'), "
             f"lambda p: regexp_replace(p, '^[ '']+|[ '']+$', '', 'g')), lambda p: length(p) > 0)")
    cands = f"list_filter({parts}, lambda p: contains(p, ',') AND NOT contains(lower(p), 'mail'))"
    cand = f"{cands}[-1]"
    last = _strip(f"split_part({cand}, ',', 1)")
    first = _strip(f"substr({cand}, strpos({cand}, ',') + 1)")
    name = _squeeze(f"{first} || ' ' || {last}")
    return f"(CASE WHEN {cand} IS NULL OR {name} = '' THEN NULL ELSE {name} END)"


FEED_BASE = (FQ.DECODED, FQ.KEYED, FQ.DEDUP)
SCORED_BASE = (FQ.DECODED, FQ.KEYED, FQ.DEDUP, FQ.CLEAN, FQ.SCORES, FQ.SCORED)

SENDER_NAMES = f"""
sn_rows AS (
  SELECT lower({_strip('sender')}) AS sender_norm, {_folder_name('x_folder')} AS name,
         arrived_at, "partition", "offset"
  FROM dedup
),
sender_names AS (
  SELECT sender_norm, name FROM sn_rows
  WHERE sender_norm IS NOT NULL AND sender_norm <> '' AND name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sender_norm
                             ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
)"""

NAME_MAP = f"""
vemails AS (SELECT DISTINCT lower({_strip('id')}) AS email FROM v),
name_map AS (
  SELECT ve2.email, coalesce(s.name, {_name_from_address('ve2.email')}) AS name,
         CASE WHEN s.name IS NOT NULL THEN 'folder' ELSE 'address' END AS source
  FROM vemails ve2 LEFT JOIN sender_names s ON s.sender_norm = ve2.email
)"""


def _w(*ctes):
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


def _named(x: str) -> str:
    key = f"lower({_strip(x)})"
    return (f"coalesce((SELECT name FROM name_map WHERE name_map.email = {key}), "
            f"{_name_from_address(key)})")


ADDRESS_NAMES_SQL = _w(*FEED_BASE) + f"""
, items AS (
  SELECT DISTINCT unnest(list_filter(list_concat([{_strip('sender')}], {FQ._items('"to"')},
                                                 {FQ._items('cc')}, {FQ._items('bcc')}),
                                     lambda x: x IS NOT NULL AND length(x) > 0)) AS raw
  FROM dedup
)
SELECT raw,
  CASE WHEN regexp_full_match(raw, '[^<]*<[^<>]*>')
       THEN {_strip("replace(regexp_extract(raw, '^([^<]*)<', 1), '\"', '')")} ELSE '' END AS name,
  CASE WHEN regexp_full_match(raw, '[^<]*<[^<>]*>')
       THEN lower({_strip("regexp_extract(raw, '<([^<>]*)>$', 1)")}) ELSE lower(raw) END AS address
FROM items
"""

DISPLAY_NAMES_SQL = _w(GQ.VALID) + f"""
, vemails AS (SELECT DISTINCT lower({_strip('id')}) AS email FROM v)
SELECT email, {_name_from_address('email')} AS name FROM vemails
"""

FOLDER_NAMES_SQL = _w(FQ.DECODED) + f"""
SELECT x_folder, {_folder_name('x_folder')} AS name
FROM (SELECT DISTINCT x_folder FROM decoded WHERE x_folder IS NOT NULL)
"""

SENDER_NAMES_SQL = _w(*FEED_BASE, SENDER_NAMES) + "SELECT * FROM sender_names"

EMAIL_NAME_MAP_SQL = _w(*FEED_BASE, SENDER_NAMES, GQ.VALID, NAME_MAP) + "SELECT * FROM name_map"

PEOPLE_LABELS_SQL = _w(*FEED_BASE, SENDER_NAMES, GQ.VALID, NAME_MAP) + (
    "SELECT email, name || ' <' || email || '>' AS label FROM name_map")

RELATIONS_TABLE_SQL = _w(*FEED_BASE, SENDER_NAMES, GQ.VALID, NAME_MAP, GQ.TOP_EDGES_CTE) + f"""
SELECT rank, {_named('src')} AS from_name, {_named('dst')} AS to_name, weight,
       coalesce(avg_sentiment, 0.0) AS avg_sentiment, sample_subject, src, dst
FROM top_edges WHERE rank <= 30
"""

PEOPLE_TABLE_SQL = _w(*FEED_BASE, SENDER_NAMES, *GQ.ALL_METRICS, NAME_MAP) + f"""
, tp AS (SELECT CAST(row_number() OVER (ORDER BY {GQ.PR_ORDER}) AS INTEGER) AS rank, *
         FROM vm ORDER BY {GQ.PR_ORDER} LIMIT 100)
SELECT rank, {_named('tp.email')} AS name, email, pagerank, total_degree, in_degree, out_degree,
       community_id
FROM tp
"""

RECENT = """
recent AS (
  SELECT CAST(row_number() OVER (ORDER BY sent_at DESC NULLS LAST, doc_id) AS INTEGER) AS rank,
         doc_id, sender, subject, sentiment, sentiment_score, sent_at
  FROM scored ORDER BY sent_at DESC NULLS LAST, doc_id LIMIT 15
)"""

RECENT_EMAILS_SQL = _w(*SCORED_BASE, RECENT) + "SELECT * FROM recent"

LATEST_SENT_SQL = _w(*SCORED_BASE) + """
SELECT CAST(row_number() OVER (ORDER BY sent_at DESC, doc_id) AS INTEGER) AS rank,
       doc_id, sender, subject, sent_at, (SELECT count(*) FROM scored) AS total
FROM scored WHERE sent_at IS NOT NULL ORDER BY sent_at DESC, doc_id LIMIT 5
"""

RECENT_MAIL_LIST_SQL = _w(*SCORED_BASE, RECENT, SENDER_NAMES, GQ.VALID, NAME_MAP) + f"""
SELECT rank,
  substr(CASE WHEN subject IS NULL OR subject = '' THEN '(无主题)' ELSE subject END, 1, 50) AS subject_text,
  {_named('sender')} AS who, coalesce(sentiment_score, 0.0) AS score,
  coalesce(strftime(sent_at, '%Y-%m-%dT%H:%M'), 'N/A') AS sent_text
FROM recent
"""

CONTACTS_BASE = (*SCORED_BASE, FQ.SIGNED, FQ.EDGES)

TRAFFIC_BY_SCOPE_SQL = _w(*CONTACTS_BASE) + """
SELECT CASE WHEN contains(src, 'corvane') THEN 'internal' ELSE 'external' END AS src_scope,
       CASE WHEN contains(dst, 'corvane') THEN 'internal' ELSE 'external' END AS dst_scope,
       count(*) AS n_contacts, count(DISTINCT doc_id) AS n_emails,
       avg(signed_sentiment) AS avg_sentiment
FROM contacts GROUP BY ALL
"""

PAIR_MATRIX_SQL = _w(*CONTACTS_BASE) + """
SELECT least(src, dst) AS person_1, greatest(src, dst) AS person_2,
       count(*) FILTER (WHERE src < dst) AS n_1_to_2, count(*) FILTER (WHERE src > dst) AS n_2_to_1,
       count(*) AS total, avg(signed_sentiment) AS avg_sentiment,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM contacts GROUP BY ALL
"""

# Exact distinct correspondents; the approximate query is checked against it.
EXACT_DEGREES_SQL = _w(*CONTACTS_BASE) + """
, people AS (SELECT src AS email FROM contacts UNION SELECT dst FROM contacts)
SELECT email,
       (SELECT count(DISTINCT dst) FROM contacts c WHERE c.src = p.email) AS est_out,
       (SELECT count(DISTINCT src) FROM contacts c WHERE c.dst = p.email) AS est_in
FROM people p
"""

# Exact subject counts; the bounded-memory query is checked against it.
EXACT_SUBJECT_COUNTS_SQL = _w(*FEED_BASE) + f"""
SELECT CASE WHEN subject IS NULL OR subject = '' THEN '(无主题)' ELSE {_strip('subject')} END AS subject,
       count(*) AS n
FROM dedup GROUP BY 1
"""

PAIR = f"""
busiest AS (
  SELECT dst AS b FROM contacts WHERE src = '{PERSON_A}'
  GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1
),
pair_rows AS (
  SELECT s.*, lower({_strip('s.sender')}) AS sender_norm,
         {FQ.RCPT.replace('"to"', 's."to"').replace('(cc', '(s.cc').replace('(bcc', '(s.bcc')} AS rcpt
  FROM signed s
),
pair_emails AS (
  SELECT doc_id,
    sender_norm || ' → ' || CASE WHEN sender_norm = '{PERSON_A}' THEN (SELECT b FROM busiest)
                                 ELSE '{PERSON_A}' END AS direction,
    sender_norm AS sender,
    CASE WHEN subject IS NULL OR subject = '' THEN '(无主题)' ELSE {_strip('subject')} END AS subject,
    coalesce(upper(sentiment), 'N/A') AS sentiment, coalesce(sentiment_score, 0.0) AS sentiment_score,
    signed_sentiment, sent_at
  FROM pair_rows
  WHERE (sender_norm = '{PERSON_A}' AND list_contains(rcpt, (SELECT b FROM busiest)))
     OR (sender_norm = (SELECT b FROM busiest) AND list_contains(rcpt, '{PERSON_A}'))
)"""

PAIR_EMAILS_SQL = _w(*CONTACTS_BASE, PAIR) + "SELECT * FROM pair_emails"

PAIR_SUMMARY_SQL = _w(*CONTACTS_BASE, PAIR) + f"""
SELECT '{PERSON_A}' AS a, (SELECT b FROM busiest) AS b, count(*) AS total,
       count(*) FILTER (WHERE sender = '{PERSON_A}') AS a_to_b,
       count(*) FILTER (WHERE sender = (SELECT b FROM busiest)) AS b_to_a,
       coalesce(avg(signed_sentiment), 0.0) AS avg_sentiment
FROM pair_emails
"""

PAIR_TOPICS_SQL = _w(*CONTACTS_BASE, PAIR) + """
SELECT subject, count(*) AS n_emails FROM pair_emails
GROUP BY subject ORDER BY n_emails DESC, subject LIMIT 10
"""
