"""Mail that survives only as a quotation: original messages quoted in the
bodies of answers, and which of them the archive holds itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.functions import text
from mailgraph.operators.threads import base_subject

_MARKER = r"(?imd)^[ \t]*-[- \t]*original message[ \t]*-[- \t]*$"
_FIELDS = {"quoted_from": "From:", "quoted_sent": "Sent:", "quoted_to": "To:", "quoted_subject": "Subject:"}
_END = 2 ** 31 - 1


def _quotation(piece: Column) -> Column:
    """Header fields and text of what follows a marker. The header begins
    after any blank lines and ends at the next one."""
    parts = F.split(F.regexp_replace(piece, r"(?U)^\s*\n", ""), r"(?U)\n[^\S\n]*\n", 2)
    # a header line without a colon goes on with the one before
    header = F.regexp_replace(parts[0], r"\n([^:\n]*)(?=\n|\z)", " $1")
    fields = [text.strip_ws(F.regexp_substr(header, F.lit(f"(?imd)^{name}.*$")).substr(len(name) + 1, _END))
              .alias(column) for column, name in _FIELDS.items()]
    return F.struct(*fields, text.strip_ws(F.coalesce(F.get(parts, F.lit(1)), F.lit(""))).alias("quoted_text"))


def _said(subject: Column, body: Column) -> list[Column]:
    """What an original and its quotation agree in."""
    body = text.squeeze_ws(body)
    return [base_subject(F.coalesce(subject, F.lit(""))).alias("about"),
            F.when(body != "", F.sha2(body, 256)).alias("said")]


def quoted_mail(dedup: DataFrame) -> DataFrame:
    """One row per different quotation: its header fields and text, the number
    of emails that hold it, and the smallest doc_id of an email that says the
    same under the same subject (null if the archive lacks it)."""
    pieces = F.split(F.regexp_replace(F.coalesce("body", F.lit("")), "\r\n", "\n"), _MARKER)
    mail = dedup.select("doc_id", "subject", pieces.alias("pieces"))
    quotations = F.array_distinct(F.transform(F.slice("pieces", 2, F.size("pieces")), _quotation))
    found = (mail.select(F.inline(quotations))
             .groupBy(*_FIELDS, "quoted_text").agg(F.count("*").alias("n_quoting")))
    originals = (mail.select("doc_id", *_said(F.col("subject"), F.col("pieces")[0])).where("said IS NOT NULL")
                 .groupBy("about", "said").agg(F.min("doc_id").alias("archived_doc_id")))
    return (found.select("*", *_said(F.col("quoted_subject"), F.col("quoted_text")))
            .join(originals, ["about", "said"], "left").drop("about", "said"))
