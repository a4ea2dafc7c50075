"""Text expressions: white space, address lists, body cleaning, names.

All of these are built from Spark SQL functions (regular expressions and
higher-order array functions), so they run inside whole-stage codegen on
the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgraph.config import CLEAN_BODY_MAX_CHARS, NO_SUBJECT

# All characters with the Unicode property White_Space.
_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_ANY_WS = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing (Unicode) white space, in linear time."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def squeeze_ws(c) -> Column:
    """Replace every run of (Unicode) white space by one space and trim."""
    return F.trim(F.regexp_replace(_col(c), _ANY_WS, " "))


def norm_address(c) -> Column:
    """Trimmed, lower-cased address (null stays null)."""
    return F.lower(strip_ws(c))


def split_items(c) -> Column:
    """Split an address list at commas and semicolons.

    Items are trimmed and empty items dropped; case, order and repeats are
    kept. Null text gives an empty array.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), "[,;]")
    return F.filter(F.transform(parts, strip_ws), lambda x: F.length(x) > 0)


def split_addresses(c, lower: bool = True, require_at: bool = True) -> Column:
    """Address items of a list, optionally lower-cased and kept only with '@'."""
    items = split_items(c)
    if lower:
        items = F.transform(items, F.lower)
    if require_at:
        items = F.filter(items, lambda x: x.contains("@"))
    return items


def recipients(to, cc, bcc) -> Column:
    """Distinct, sorted, lower-cased recipient addresses of to, cc and bcc."""
    merged = F.concat(split_addresses(to), split_addresses(cc), split_addresses(bcc))
    return F.array_sort(F.array_distinct(merged))


# Lines blanked before scoring: forwarded-message banners and header lines
# that start a quoted message. Quoted ('>') lines are blanked first.
_QUOTED_LINE = r"(?imdU)^>.*$"
_HEADER_LINES = (
    r"(?imdU)^(?:-+[ \t]*original message[ \t]*-+|from:|sent:|to:|cc:|subject:).*$"
)
# A stretch fenced by runs of six or more stars (disclaimers), across lines.
_STAR_FENCE = r"(?s)\*{6,}.*?\*{6,}"


def clean_body(c, max_chars: int = CLEAN_BODY_MAX_CHARS) -> Column:
    """Body text prepared for a sentiment scorer.

    Null gives ''. CR LF becomes LF; quoted lines, 'original message'
    banners and forwarded header lines become a space; star-fenced blocks
    become a space; white space is squeezed, the ends trimmed and the text
    cut to `max_chars` characters (the last may be a space).
    """
    text = F.regexp_replace(F.coalesce(_col(c), F.lit("")), "\r\n", "\n")
    text = F.regexp_replace(text, _QUOTED_LINE, " ")
    text = F.regexp_replace(text, _HEADER_LINES, " ")
    text = F.regexp_replace(text, _STAR_FENCE, " ")
    text = squeeze_ws(text)
    return F.substring(text, 1, max_chars)


def subject_key(c) -> Column:
    """Display subject: a placeholder for a null or empty subject, else the
    subject trimmed."""
    s = _col(c)
    return F.when(s.isNull() | (s == ""), F.lit(NO_SUBJECT)).otherwise(strip_ws(s))


def title_case(c) -> Column:
    """Title case: every maximal run of letters starts upper-case and
    continues lower-case ('o2b' gives 'O2B'), as Python's str.title does."""
    chars = F.split(_col(c), "")

    def is_letter(x):
        return F.upper(x) != F.lower(x)

    def fix(x, i):
        prev = F.when(i > 0, F.element_at(chars, i))
        starts_run = (i == 0) | ~F.coalesce(is_letter(prev), F.lit(False))
        return F.when(is_letter(x) & starts_run, F.upper(x)).otherwise(F.lower(x))

    return F.array_join(F.transform(chars, fix), "")


def name_from_address(c) -> Column:
    """Readable name from an address's local part.

    'mara.olsen.1145@x' gives 'Mara Olsen 1145'; an empty result gives
    'Unknown'.
    """
    local = F.substring_index(F.coalesce(_col(c), F.lit("")), "@", 1)
    local = squeeze_ws(F.translate(local, "._-", "   "))
    return F.when(local == "", F.lit("Unknown")).otherwise(title_case(local))


def name_from_folder(c) -> Column:
    """Mailbox owner's name, as 'First Last', from a folder path.

    Backslashes count as '/'; parts are stripped of spaces and single
    quotes; the last part holding ',' and not 'mail' is 'Last, First'.
    Null when no part qualifies or the name is empty.
    """
    parts = F.split(F.translate(_col(c), "\\", "/"), "/")
    parts = F.transform(parts, lambda p: F.regexp_replace(p, r"^[ ']+|[ ']+$", ""))
    parts = F.filter(parts, lambda p: F.length(p) > 0)
    cands = F.filter(
        parts, lambda p: p.contains(",") & ~F.lower(p).contains("mail"))
    cand = F.try_element_at(cands, F.lit(-1))
    last = strip_ws(F.substring_index(cand, ",", 1))
    first = strip_ws(F.regexp_extract(cand, r"^[^,]*,(?s)(.*)$", 1))
    name = squeeze_ws(F.concat_ws(" ", first, last))
    return F.when(cand.isNull() | (name == ""), F.lit(None)).otherwise(name)


_ANGLE_FORM = r"^([^<]*)<([^<>]*)>$"


def address_parts(c) -> Column:
    """Split an address item into (name, address).

    'Name <addr>' (name possibly quoted) gives the name without quotes and
    the trimmed, lower-cased addr; anything else gives '' and the item
    lower-cased.
    """
    item = _col(c)
    angle = item.rlike(_ANGLE_FORM)
    name = strip_ws(F.translate(F.regexp_extract(item, _ANGLE_FORM, 1), '"', ""))
    addr = norm_address(F.regexp_extract(item, _ANGLE_FORM, 2))
    return F.struct(
        F.when(angle, name).otherwise(F.lit("")).alias("name"),
        F.when(angle, addr).otherwise(F.lower(item)).alias("address"),
    )
