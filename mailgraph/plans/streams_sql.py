"""Reference SQL (DuckDB dialect) for the stream jobs' final tables."""

from mailgraph.plans import feed_sql as FQ
from mailgraph.plans import graph_sql as GQ

SENTIMENT_STREAM_SQL = FQ.SCORED_EMAILS_SQL

STREAM_EDGES_SQL = FQ.EDGE_TABLE_SQL

NOTEBOOK_APPEND_STREAM_SQL = FQ._with(FQ.DECODED) + """
SELECT topic, "partition", "offset", file_path, message_id, sent_at, sender, "to", cc, bcc, subject,
       x_folder, x_origin, x_filename, body, body_length,
       strftime(CASE WHEN regexp_full_match(sent_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
                     THEN try_strptime(sent_at, '%Y-%m-%d %H:%M:%S UTC') END,
                '%Y-%m-%dT%H:%M:%S.%g+0000') AS sent_at_iso,
       'neutral' AS sentiment
FROM decoded
"""

RELATIONSHIP_GRAPH_STREAM_SQL = """
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(sent_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
                 THEN try_strptime(sent_at, '%Y-%m-%d %H:%M:%S UTC') END AS ts
  FROM (""" + FQ.EMAIL_EDGES_TO_ONLY_SQL + """) to_only
), pick AS (
  SELECT src, dst, subject AS sample_subject FROM c
  WHERE subject IS NOT NULL AND subject <> ''
  QUALIFY row_number() OVER (PARTITION BY src, dst
                             ORDER BY ts DESC NULLS LAST, message_id DESC, position DESC) = 1
)
SELECT md5(a.src || '||' || a.dst) AS edge_id, a.src, a.dst, a.weight, a.first_contact_at,
       a.last_contact_at, p.sample_subject
FROM (SELECT src, dst, count(*) AS weight, min(ts) AS first_contact_at, max(ts) AS last_contact_at
      FROM c GROUP BY src, dst) a
LEFT JOIN pick p ON p.src = a.src AND p.dst = a.dst
"""

EDGE_STORE_MERGE_SQL = FQ._with(FQ.DECODED, FQ.KEYED, FQ.DEDUP, FQ.CLEAN, FQ.SCORES, FQ.SCORED,
                                FQ.SIGNED, FQ.EDGES) + """
, j AS (
  SELECT s.edge_id AS s_edge_id, s.src AS s_src, s.dst AS s_dst, s.weight AS s_weight,
         s.first_contact_at AS s_first, s.last_contact_at AS s_last,
         s.sample_subject AS s_subject, s.sentiment_sum AS s_sum, s.avg_sentiment AS s_avg,
         n.*
  FROM edge_docs s FULL OUTER JOIN edge_table n ON s.src = n.src AND s.dst = n.dst
)
SELECT
  CASE WHEN src IS NULL THEN s_edge_id WHEN s_edge_id IS NOT NULL THEN s_edge_id ELSE edge_id END AS edge_id,
  CASE WHEN src IS NULL THEN s_src ELSE src END AS src,
  CASE WHEN src IS NULL THEN s_dst ELSE dst END AS dst,
  CAST(CASE WHEN src IS NULL THEN s_weight ELSE coalesce(s_weight, 0) + weight END AS BIGINT) AS weight,
  CASE WHEN src IS NULL THEN s_first ELSE least(s_first, first_contact_at) END AS first_contact_at,
  CASE WHEN src IS NULL THEN s_last ELSE greatest(s_last, last_contact_at) END AS last_contact_at,
  CASE WHEN src IS NULL THEN s_subject ELSE coalesce(sample_subject, s_subject) END AS sample_subject,
  CASE WHEN src IS NULL THEN s_sum ELSE coalesce(s_sum, 0.0) + sentiment_sum END AS sentiment_sum,
  CASE WHEN src IS NULL THEN s_avg
       WHEN s_edge_id IS NULL THEN avg_sentiment
       WHEN coalesce(s_weight, 0) + weight > 0
         THEN (coalesce(s_sum, 0.0) + sentiment_sum) / (coalesce(s_weight, 0) + weight)
       ELSE 0.0 END AS avg_sentiment
FROM j
"""

INGEST_PROGRESS_SQL = FQ._with(FQ.DECODED, FQ.KEYED) + """
, h AS (SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS n FROM mail_feed GROUP BY 1),
spine AS (
  SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h),
                                INTERVAL 1 HOUR)) AS hour
),
fd AS (SELECT doc_id, min(date_trunc('hour', arrived_at)) AS hour FROM keyed_ok GROUP BY doc_id),
nd AS (SELECT hour, count(*) AS n FROM fd GROUP BY hour),
t AS (
  SELECT s.hour, coalesce(h.n, 0) AS rows_arrived,
         sum(coalesce(h.n, 0)) OVER (ORDER BY s.hour) AS rows_so_far,
         sum(coalesce(nd.n, 0)) OVER (ORDER BY s.hour) AS docs_so_far
  FROM spine s LEFT JOIN h ON h.hour = s.hour LEFT JOIN nd ON nd.hour = s.hour
)
SELECT hour, rows_arrived, CAST(rows_so_far AS BIGINT) AS rows_so_far,
       CAST(docs_so_far AS BIGINT) AS docs_so_far,
       rows_so_far / (SELECT count(*) FROM mail_feed) AS progress, rows_arrived / 3600.0 AS rate_per_s
FROM t
"""

TABLE_COUNTS_SQL = """
SELECT 'mail_feed' AS table_name, count(*) AS n_rows FROM mail_feed
UNION ALL SELECT 'mail_raw', count(*) FROM mail_raw
UNION ALL SELECT 'model_scores', count(*) FROM model_scores
UNION ALL SELECT 'edge_docs', count(*) FROM edge_docs
UNION ALL SELECT 'sentiment_lexicon', count(*) FROM sentiment_lexicon
"""

# The edge table after the emails with a label of the second model took it.
RESCORED_EDGES_SQL = FQ._with(
    FQ.DECODED, FQ.KEYED, FQ.DEDUP, FQ.CLEAN, FQ.SCORES, FQ.SCORED, """
switched AS (
  SELECT s.* REPLACE (CASE WHEN n.sentiment IS NULL THEN s.sentiment ELSE n.sentiment END AS sentiment,
                      CASE WHEN n.sentiment IS NULL THEN s.sentiment_score ELSE n.score END AS sentiment_score)
  FROM scored s
  LEFT JOIN (SELECT * FROM norm_scores2 WHERE model = 'senti-small-v2') n
    ON n.doc_key = s.doc_id AND s.clean_body <> ''
)""", FQ.SIGNED.replace("FROM scored", "FROM switched"), FQ.EDGES) + "SELECT * FROM edge_table"

REPAIRED_EDGES_SQL = f"""
WITH usable AS (
  SELECT * REPLACE (lower(regexp_replace(src, '^{FQ.WS}+|{FQ.WS}+$', '', 'g')) AS src,
                    lower(regexp_replace(dst, '^{FQ.WS}+|{FQ.WS}+$', '', 'g')) AS dst)
  FROM edge_docs
  WHERE regexp_matches(src, '[^ ]') AND regexp_matches(dst, '[^ ]') AND weight > 0
)
SELECT md5(src || '||' || dst) AS edge_id, src, dst, sum(weight)::BIGINT AS weight,
       min(least(first_contact_at, last_contact_at)) AS first_contact_at,
       max(greatest(first_contact_at, last_contact_at)) AS last_contact_at,
       first(sample_subject ORDER BY last_contact_at DESC NULLS LAST, edge_id DESC)
         FILTER (sample_subject <> '') AS sample_subject,
       sum(sentiment_sum) FILTER (isfinite(sentiment_sum)) AS sentiment_sum,
       sum(sentiment_sum) FILTER (isfinite(sentiment_sum)) / sum(weight) AS avg_sentiment
FROM usable GROUP BY src, dst
"""

# The edge table in which all copies of a mail count as one email.
MAILS_COUNTED_ONCE_SQL = FQ._with(
    FQ.DECODED, FQ.KEYED, FQ.DEDUP, FQ.CLEAN, FQ.SCORES, FQ.SCORED,
    FQ.SIGNED.replace("signed AS", "labelled AS"), f"""
alike AS (
  SELECT *, lower(regexp_replace(sender, '^{FQ.WS}+|{FQ.WS}+$', '', 'g')) AS who,
         trim(regexp_replace(coalesce(subject, ''), '{FQ.WS}+', ' ', 'g')) AS about,
         trim(regexp_replace(coalesce(body, ''), '{FQ.WS}+', ' ', 'g')) AS says
  FROM labelled
),
mailed AS (
  SELECT *, CASE WHEN who IS NULL OR sent_at IS NULL OR says = '' THEN doc_id
                 ELSE min(doc_id) OVER (PARTITION BY who, sent_at, about, says) END AS mail_id
  FROM alike
),
signed AS (
  SELECT mail_id AS doc_id, first(sender ORDER BY doc_id) AS sender, first(sent_at) AS sent_at,
         arg_min(struct_pack(s := subject), doc_id).s AS subject,
         string_agg("to", ',') AS "to", string_agg(cc, ',') AS cc, string_agg(bcc, ',') AS bcc,
         coalesce(first(signed_sentiment ORDER BY doc_id) FILTER (sentiment IS NOT NULL), 0.0) AS signed_sentiment
  FROM mailed GROUP BY mail_id
)""", FQ.EDGES) + "SELECT * FROM edge_table"

MERGED_PEOPLE_SQL = FQ._with(FQ.DECODED, FQ.KEYED, FQ.DEDUP, f"""
files AS (
  SELECT lower(regexp_replace(sender, '^{FQ.WS}+|{FQ.WS}+$', '', 'g')) AS address,
         split_part(file_path, '/', 1) AS mailbox, count(DISTINCT file_path) AS n
  FROM decoded
  WHERE split_part(file_path, '/', 2) IN ('sent', '_sent_mail', 'sent_items')
    AND len(string_split(file_path, '/')) > 2 AND split_part(file_path, '/', 1) <> '' AND contains(sender, '@')
  GROUP BY 1, 2
),
own AS (SELECT address, mailbox FROM files
        QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, mailbox) = 1),
person AS (SELECT address, min(address) OVER (PARTITION BY mailbox) AS id FROM own),
sent AS (
  SELECT doc_id, lower(regexp_replace(sender, '^{FQ.WS}+|{FQ.WS}+$', '', 'g')) AS a, unnest({FQ.RCPT}) AS b
  FROM dedup WHERE contains(sender, '@')
),
ve AS (
  SELECT DISTINCT doc_id, coalesce(p.id, a) AS src, coalesce(q.id, b) AS dst
  FROM sent LEFT JOIN person p ON p.address = a LEFT JOIN person q ON q.address = b
  WHERE coalesce(p.id, a) <> coalesce(q.id, b)
),
v AS (SELECT src AS id FROM ve UNION SELECT dst FROM ve),
e AS (SELECT DISTINCT src, dst FROM ve)""", GQ.DEGREES, GQ.LINKS, GQ._pagerank_ctes("links")) + """
SELECT email AS person_id,
       coalesce((SELECT list(address ORDER BY address) FROM person WHERE id = email), [email]) AS addresses,
       (SELECT count(DISTINCT doc_id) FROM ve WHERE src = email) AS n_sent,
       (SELECT count(DISTINCT doc_id) FROM ve WHERE dst = email) AS n_received,
       in_degree, out_degree, pagerank
FROM deg JOIN pr USING (email)
"""

MAIL_SEARCH_SQL = FQ._with(FQ.DECODED, FQ.KEYED, FQ.DEDUP, r"""
asked AS (
  SELECT DISTINCT search, unnest(string_split_regex(lower(search), '[^\p{L}\p{Nd}]+')) AS word
  FROM (SELECT unnest(['gas storage contract', 'Capacity dispute penalty', 'café', 'urgent']) AS search)
),
mail AS (
  SELECT doc_id, list_filter(string_split_regex(lower(coalesce(subject, '') || ' ' || coalesce(body, '')),
                                                '[^\p{L}\p{Nd}]+'), lambda w: w <> '') AS words
  FROM dedup
),
size AS (SELECT count(*) AS n, avg(len(words)) AS l FROM mail WHERE len(words) > 0),
held AS (SELECT doc_id, len(words) AS len, unnest(words) AS word FROM mail),
tf AS (SELECT word, doc_id, len, count(*) AS tf FROM held GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
found AS (
  SELECT search, doc_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf
                                   / (tf + 1.2 * (0.25 + 0.75 * len / l))), 6) AS score
  FROM asked JOIN tf USING (word) JOIN df USING (word), size GROUP BY search, doc_id
)""") + """
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM found WHERE score > 0 QUALIFY rank <= 10
"""
