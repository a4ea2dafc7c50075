"""Reference SQL (DuckDB dialect) for the feed queries.

Each constant states, independently of the Spark code, what one query
returns over the stored tables registered as views under their names.
The test suite runs both and compares the rows. Shared steps are common
table expressions composed into each statement.
"""

# Unicode white space for RE2 (DuckDB): ASCII space class plus separators.
WS = r"[\s\x{0b}\x{85}\p{Z}]"

DECODED = f"""
decoded AS (
  SELECT topic, "partition", "offset", arrived_at,
         value->>'$.file_path' AS file_path, value->>'$.message_id' AS message_id,
         value->>'$.sent_at' AS sent_at, value->>'$.sender' AS sender,
         value->>'$.to' AS "to", value->>'$.cc' AS cc, value->>'$.bcc' AS bcc,
         value->>'$.subject' AS subject, value->>'$.x_folder' AS x_folder,
         value->>'$.x_origin' AS x_origin, value->>'$.x_filename' AS x_filename,
         value->>'$.body' AS body,
         CASE WHEN json_type(value, '$.body_length') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(value, '$.body_length') AS INTEGER) END AS body_length
  FROM (SELECT * FROM mail_feed
        WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)
)"""

KEYED = """
keyed AS (
  SELECT *, CASE WHEN message_id IS NOT NULL AND message_id <> '' THEN message_id
                 ELSE file_path END AS doc_id
  FROM decoded
),
keyed_ok AS (SELECT * FROM keyed WHERE doc_id IS NOT NULL AND doc_id <> '')"""

DEDUP = """
dedup AS (
  SELECT doc_id, file_path, message_id, sent_at, sender, "to", cc, bcc, subject,
         x_folder, x_origin, x_filename, body, body_length, arrived_at, "partition", "offset"
  FROM keyed_ok
  QUALIFY row_number() OVER (PARTITION BY doc_id
                             ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
)"""

CLEAN = f"""
cleaned AS (
  SELECT *,
    substr(trim(regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(replace(coalesce(body, ''), chr(13) || chr(10), chr(10)),
                         '(?im)^>.*$', ' ', 'g'),
          '(?im)^(?:-+{WS}*original message{WS}*-+|from:|sent:|to:|cc:|subject:).*$', ' ', 'g'),
        '(?s)\\*{{6,}}.*?\\*{{6,}}', ' ', 'g'),
      '{WS}+', ' ', 'g')), 1, 4000) AS clean_body
  FROM dedup
)"""

SCORES = f"""
latest_scores AS (
  SELECT * FROM model_scores
  QUALIFY row_number() OVER (PARTITION BY doc_key, model ORDER BY scored_at DESC) = 1
),
norm_scores AS (
  SELECT doc_key, model,
    CASE WHEN label IS NULL THEN NULL
         WHEN upper(regexp_replace(label, '^{WS}+|{WS}+$', '', 'g')) IN ('POSITIVE', 'NEGATIVE')
           THEN upper(regexp_replace(label, '^{WS}+|{WS}+$', '', 'g'))
         WHEN contains(upper(regexp_replace(label, '^{WS}+|{WS}+$', '', 'g')), 'POS') THEN 'POSITIVE'
         ELSE 'NEGATIVE' END AS sentiment,
    score AS raw_score, scored_at
  FROM latest_scores
),
norm_scores2 AS (
  SELECT doc_key, model, sentiment,
    CASE WHEN sentiment IS NOT NULL AND NOT isnan(raw_score) AND NOT isinf(raw_score)
         THEN raw_score END AS score,
    scored_at
  FROM norm_scores
)"""

SCORED = """
scored AS (
  SELECT c.doc_id, c.file_path, c.message_id,
    CASE WHEN regexp_full_match(c.sent_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
         THEN try_strptime(c.sent_at, '%Y-%m-%d %H:%M:%S UTC') END AS sent_at,
    c.sender, coalesce(c."to", '') AS "to", coalesce(c.cc, '') AS cc, coalesce(c.bcc, '') AS bcc,
    c.subject, c.x_folder, c.x_origin, c.x_filename, c.body, c.body_length, c.clean_body,
    CASE WHEN c.clean_body <> '' THEN s.sentiment END AS sentiment,
    CASE WHEN c.clean_body <> '' THEN s.score END AS sentiment_score
  FROM cleaned c
  LEFT JOIN (SELECT * FROM norm_scores2 WHERE model = 'distil-sst2-en') s ON s.doc_key = c.doc_id
)"""

SIGNED = """
signed AS (
  SELECT *, coalesce(CASE WHEN sentiment = 'POSITIVE' THEN sentiment_score
                          WHEN sentiment = 'NEGATIVE' THEN -sentiment_score END, 0.0) + 0.0 AS signed_sentiment
  FROM scored
)"""


def _items(col: str) -> str:
    return (f"list_filter(list_transform(string_split_regex(coalesce({col}, ''), '[,;]'), "
            f"lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g')), lambda x: length(x) > 0)")


def _addrs(col: str) -> str:
    return (f"list_filter(list_transform({_items(col)}, lambda x: lower(x)), "
            f"lambda x: contains(x, '@'))")


RCPT = f"list_sort(list_distinct(list_concat({_addrs('\"to\"')}, {_addrs('cc')}, {_addrs('bcc')})))"

EDGES = f"""
contacts AS (
  SELECT doc_id, src, dst, sent_at, subject, signed_sentiment FROM (
    SELECT doc_id, lower(regexp_replace(sender, '^{WS}+|{WS}+$', '', 'g')) AS src,
           unnest({RCPT}) AS dst, sent_at, subject, signed_sentiment
    FROM signed
  ) WHERE src IS NOT NULL AND contains(src, '@') AND dst <> src
),
subject_pick AS (
  SELECT src, dst, subject AS sample_subject FROM contacts
  WHERE subject IS NOT NULL AND subject <> ''
  QUALIFY row_number() OVER (PARTITION BY src, dst
                             ORDER BY sent_at DESC NULLS LAST, doc_id DESC) = 1
),
edge_table AS (
  SELECT md5(a.src || '||' || a.dst) AS edge_id, a.src, a.dst, a.weight,
         a.first_contact_at, a.last_contact_at, p.sample_subject,
         a.sentiment_sum, a.sentiment_sum / a.weight AS avg_sentiment
  FROM (SELECT src, dst, count(*) AS weight, min(sent_at) AS first_contact_at,
               max(sent_at) AS last_contact_at, sum(signed_sentiment) AS sentiment_sum
        FROM contacts GROUP BY src, dst) a
  LEFT JOIN subject_pick p ON p.src = a.src AND p.dst = a.dst
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DECODE_FEED_SQL = _with(DECODED) + "SELECT * FROM decoded"

FEED_QUARANTINE_SQL = """
SELECT topic, "partition", "offset", arrived_at, key, value FROM mail_feed
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)
"""

DOC_IDS_SQL = _with(DECODED, KEYED) + (
    'SELECT topic, "partition", "offset", doc_id, message_id, file_path FROM keyed_ok')

DEDUP_EMAILS_SQL = _with(DECODED, KEYED, DEDUP) + "SELECT * FROM dedup"

DEDUP_BY_MESSAGE_ID_SQL = _with(DECODED) + f"""
SELECT message_id, file_path, sender, "to", sent_at, subject, arrived_at FROM decoded
WHERE message_id IS NOT NULL AND regexp_replace(message_id, '^{WS}+|{WS}+$', '', 'g') <> ''
QUALIFY row_number() OVER (PARTITION BY message_id
                           ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
"""

TYPED_EMAILS_SQL = _with(DECODED, KEYED, DEDUP) + f"""
SELECT doc_id, message_id, sender, {_items('"to"')} AS recipients, {_items('cc')} AS cc,
       {_items('bcc')} AS bcc, subject, body,
       CASE WHEN regexp_full_match(sent_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} UTC')
            THEN try_strptime(sent_at, '%Y-%m-%d %H:%M:%S UTC') END AS sent_at,
       false AS has_attachments, CAST(NULL AS VARCHAR[]) AS attachment_names,
       x_folder AS folder, CAST(NULL AS VARCHAR) AS thread_id
FROM dedup
"""

RECIPIENT_LISTS_SQL = _with(DECODED, KEYED, DEDUP) + f"""
SELECT doc_id, lower(regexp_replace(sender, '^{WS}+|{WS}+$', '', 'g')) AS sender_norm,
       {RCPT} AS recipients, CAST(len({RCPT}) AS INTEGER) AS n_recipients
FROM dedup
"""

CLEAN_BODIES_SQL = _with(DECODED, KEYED, DEDUP, CLEAN) + "SELECT doc_id, body, clean_body FROM cleaned"

NORMALIZE_SCORES_SQL = _with(SCORES) + "SELECT * FROM norm_scores2"

SCORED_EMAILS_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED) + "SELECT * FROM scored"

SIGNED_SENTIMENT_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED) + (
    "SELECT doc_id, sentiment, sentiment_score, signed_sentiment FROM signed")

EMAIL_EDGES_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED, EDGES) + "SELECT * FROM contacts"

EDGE_TABLE_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED, EDGES) + "SELECT * FROM edge_table"

EMAIL_EDGES_TO_ONLY_SQL = _with(DECODED) + f"""
, dm AS (
  SELECT * FROM decoded
  WHERE message_id IS NOT NULL AND regexp_replace(message_id, '^{WS}+|{WS}+$', '', 'g') <> ''
  QUALIFY row_number() OVER (PARTITION BY message_id
                             ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
), items AS (
  SELECT message_id, regexp_replace(sender, '^{WS}+|{WS}+$', '', 'g') AS src,
         {_items('"to"')} AS its, sent_at, subject FROM dm
)
SELECT message_id, CAST(i AS INTEGER) AS position, src, its[i] AS dst, sent_at, subject
FROM items, range(1, len(its) + 1) r(i)
WHERE src IS NOT NULL AND its[i] IS NOT NULL AND src <> its[i]
  AND contains(src, '@') AND contains(its[i], '@')
"""

LEXICON_SENTIMENT_SQL = _with(DECODED, KEYED, DEDUP, CLEAN) + f"""
, lex AS (
  SELECT DISTINCT lower(regexp_replace(word, '^{WS}+|{WS}+$', '', 'g')) AS word, polarity
  FROM sentiment_lexicon
), toks AS (
  SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(clean_body), '[^a-z]+'),
                                    lambda t: length(t) > 0)) AS tok
  FROM cleaned
), hits AS (
  SELECT t.doc_id,
         count(*) FILTER (WHERE l.polarity = 'positive') AS pos_hits,
         count(*) FILTER (WHERE l.polarity = 'negative') AS neg_hits
  FROM toks t JOIN lex l ON l.word = t.tok GROUP BY t.doc_id
), counted AS (
  SELECT c.doc_id, coalesce(h.pos_hits, 0) AS pos_hits, coalesce(h.neg_hits, 0) AS neg_hits
  FROM cleaned c LEFT JOIN hits h USING (doc_id)
)
SELECT doc_id, pos_hits, neg_hits,
  CASE WHEN pos_hits > neg_hits THEN 'POSITIVE' WHEN neg_hits > pos_hits THEN 'NEGATIVE' END AS sentiment,
  CASE WHEN pos_hits <> neg_hits THEN greatest(pos_hits, neg_hits) / (pos_hits + neg_hits) END AS sentiment_score
FROM counted
"""

SCORER_AGREEMENT_SQL = _with(SCORES) + """
, both_scored AS (
  SELECT a.sentiment AS sentiment_a, b.sentiment AS sentiment_b
  FROM norm_scores2 a JOIN norm_scores2 b ON a.doc_key = b.doc_key
  WHERE a.model = 'distil-sst2-en' AND b.model = 'senti-small-v2'
    AND a.sentiment IS NOT NULL AND b.sentiment IS NOT NULL
)
SELECT sentiment_a, sentiment_b, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER () AS share
FROM both_scored GROUP BY ALL
"""

SENTIMENT_DISTRIBUTION_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED) + """
, top AS (
  SELECT sentiment, count(*) AS n_emails FROM scored WHERE sentiment IS NOT NULL
  GROUP BY sentiment ORDER BY n_emails DESC, sentiment LIMIT 10
)
SELECT sentiment, n_emails, n_emails / sum(n_emails) OVER () AS share FROM top
"""

SENDER_SENTIMENT_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED) + f"""
, s AS (SELECT *, lower(regexp_replace(sender, '^{WS}+|{WS}+$', '', 'g')) AS sender_norm FROM signed)
SELECT sender_norm, count(*) AS n_emails, count(sentiment) AS n_scored,
       avg(signed_sentiment) AS avg_signed, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM s WHERE sender_norm IS NOT NULL AND contains(sender_norm, '@')
GROUP BY sender_norm
"""

SENTIMENT_BY_MONTH_SQL = _with(DECODED, KEYED, DEDUP, CLEAN, SCORES, SCORED, SIGNED) + """
SELECT date_trunc('month', sent_at) AS month, count(*) AS n_emails, count(sentiment) AS n_scored,
       avg(signed_sentiment) AS avg_signed
FROM signed WHERE sent_at IS NOT NULL GROUP BY 1
"""
