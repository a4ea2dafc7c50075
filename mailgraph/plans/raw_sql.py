"""Reference SQL (DuckDB dialect) for the raw-archive queries."""

from mailgraph.plans.feed_sql import WS


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


LINES = f"""
msgs AS (
  SELECT row_number() OVER () AS rid, file,
         replace(coalesce(message, ''), chr(13) || chr(10), chr(10)) AS t
  FROM mail_raw
),
blocks AS (
  SELECT rid, file, t,
         CASE WHEN strpos(t, chr(10) || chr(10)) > 0
              THEN substr(t, 1, strpos(t, chr(10) || chr(10)) - 1) ELSE t END AS hb
  FROM msgs
),
lines AS (
  SELECT rid, file, i, string_split(hb, chr(10))[i] AS line
  FROM blocks, range(1, len(string_split(hb, chr(10))) + 1) r(i)
),
read_lines AS (
  SELECT *, strpos(line, ':') > 0 AS colon,
         strpos(line, ':') > 0 AND {_strip("substr(line, 1, strpos(line, ':') - 1)")} <> '' AS named,
         CASE WHEN length(line) = 0 THEN 'skip'
                 WHEN regexp_matches(line, '^{WS}') THEN 'cont'
                 WHEN strpos(line, ':') = 0 THEN 'skip'
                 ELSE 'head' END AS kind
  FROM lines
),
-- indented lines are read like others until a header with a name is there
following AS (
  SELECT *, max(CASE WHEN kind = 'head' THEN i END)
              OVER (PARTITION BY rid ORDER BY i ROWS UNBOUNDED PRECEDING) AS latest
  FROM read_lines
),
classed AS (
  SELECT * REPLACE (CASE WHEN kind = 'cont' AND i <= first_named
                         THEN CASE WHEN colon THEN 'head' ELSE 'skip' END ELSE kind END AS kind)
  FROM (SELECT *, coalesce(min(CASE WHEN named AND kind <> 'skip' THEN i END)
                             OVER (PARTITION BY rid, latest), 1e9) AS first_named
        FROM following)
),
owned AS (
  SELECT *, max(CASE WHEN kind = 'head' THEN i END)
              OVER (PARTITION BY rid ORDER BY i ROWS UNBOUNDED PRECEDING) AS owner
  FROM classed
),
entries AS (
  SELECT h.rid, h.file, h.i,
         {_strip("substr(h.line, 1, strpos(h.line, ':') - 1)")} AS name,
         {_strip("substr(h.line, strpos(h.line, ':') + 1)")}
           || coalesce((SELECT string_agg(' ' || {_strip('c.line')}, '' ORDER BY c.i)
                        FROM owned c WHERE c.rid = h.rid AND c.owner = h.i AND c.kind = 'cont'), '')
           AS value
  FROM owned h WHERE h.kind = 'head'
),
last_entries AS (
  SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY rid, name ORDER BY i DESC) = 1
)"""

MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
DATE_RE = (r"^(?:[a-z]{3},?\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{2,4})\s+"
           r"(\d{1,2}):(\d{2})(?::(\d{2}))?\s*([+-]\d{4}|[a-z]{2,3})?$")


def date_text(x: str) -> str:
    c = f"regexp_replace({_strip(x)}, '\\s+\\([^)]+\\)$', '')"

    def g(i):
        return f"regexp_extract(lower({c}), '{DATE_RE}', {i})"

    yr = (f"(CASE WHEN length({g(3)}) = 2 AND CAST({g(3)} AS INT) > 68 THEN CAST({g(3)} AS INT) + 1900 "
          f"WHEN length({g(3)}) = 2 THEN CAST({g(3)} AS INT) + 2000 ELSE CAST({g(3)} AS INT) END)")
    sec = f"(CASE WHEN {g(6)} = '' THEN 0 ELSE CAST({g(6)} AS INT) END)"
    zone = f"upper({g(7)})"
    off = (f"(CASE WHEN {zone} = '' THEN 0 WHEN regexp_full_match({zone}, '[+-]\\d{{4}}') THEN "
           f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
           f"(CAST(substr({zone}, 2, 2) AS INT) * 60 + CAST(substr({zone}, 4, 2) AS INT)) "
           f"ELSE map_extract_value(MAP {{'GMT': 0, 'UT': 0, 'UTC': 0, 'EST': -300, 'EDT': -240, "
           f"'CST': -360, 'CDT': -300, 'MST': -420, 'MDT': -360, 'PST': -480, 'PDT': -420}}, {zone}) END)")
    mon = f"list_position({MONTHS}, {g(2)})"
    ts = (f"try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', {yr}, {mon}, CAST({g(1)} AS INT), "
          f"CAST({g(4)} AS INT), CAST({g(5)} AS INT), {sec}) AS TIMESTAMP)")
    ok = (f"regexp_matches(lower({c}), '{DATE_RE}') AND {mon} IS NOT NULL AND {sec} < 60 "
          f"AND CAST({g(4)} AS INT) < 24 AND CAST({g(5)} AS INT) < 60 AND {off} IS NOT NULL")
    return (f"(CASE WHEN {x} IS NOT NULL AND {ok} AND {ts} IS NOT NULL "
            f"THEN strftime({ts} - to_minutes({off}), '%Y-%m-%d %H:%M:%S') || ' UTC' END)")


def _w(*ctes):
    return "WITH " + ",".join(ctes) + "\n"


FIRST_PER_FILE = """
firsts AS (SELECT min(rid) AS rid FROM msgs GROUP BY file)"""

RAW_HEADERS_SQL = _w(LINES, FIRST_PER_FILE) + """
SELECT file, name, value FROM last_entries WHERE rid IN (SELECT rid FROM firsts)
"""

NORMALIZE_DATES_SQL = _w(LINES, FIRST_PER_FILE) + f"""
, d AS (
  SELECT m.file, (SELECT value FROM last_entries e WHERE e.rid = m.rid AND e.name = 'Date') AS date_raw
  FROM msgs m WHERE m.rid IN (SELECT rid FROM firsts)
)
SELECT file, date_raw, {date_text('date_raw')} AS sent_at FROM d
"""


def _h(name: str) -> str:
    return f"(SELECT value FROM last_entries e WHERE e.rid = m.rid AND e.name = '{name}')"


NORMALIZE_MESSAGES_SQL = _w(LINES) + f"""
, rec AS (
  SELECT m.file AS file_path, {_h('Message-ID')} AS message_id, {_h('Date')} AS date_raw,
    {_h('From')} AS sender, {_h('To')} AS "to",
    CASE WHEN coalesce({_h('Cc')}, '') = '' THEN {_h('X-cc')} ELSE {_h('Cc')} END AS cc,
    CASE WHEN coalesce({_h('Bcc')}, '') = '' THEN {_h('X-bcc')} ELSE {_h('Bcc')} END AS bcc,
    {_h('Subject')} AS subject, {_h('X-Folder')} AS x_folder, {_h('X-Origin')} AS x_origin,
    {_h('X-FileName')} AS x_filename,
    {_strip("CASE WHEN strpos(m.t, chr(10) || chr(10)) > 0 THEN substr(m.t, strpos(m.t, chr(10) || chr(10)) + 2) ELSE '' END")} AS body
  FROM msgs m
)
SELECT file_path, message_id, {date_text('date_raw')} AS sent_at, sender, "to", cc, bcc, subject,
       x_folder, x_origin, x_filename, body, CAST(length(body) AS INTEGER) AS body_length
FROM rec
"""

PUBLISH_KEYS_SQL = """
SELECT file AS key FROM mail_raw
"""
