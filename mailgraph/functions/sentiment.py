"""Sentiment label and score expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgraph.functions.text import strip_ws


def normalize_label(c) -> Column:
    """Scorer label -> POSITIVE / NEGATIVE (null stays null).

    The label is trimmed and upper-cased; POSITIVE and NEGATIVE stay, any
    other label is POSITIVE when it contains 'POS', else NEGATIVE.
    """
    up = F.upper(strip_ws(c))
    return (F.when(up.isNull(), F.lit(None))
            .when(up.isin("POSITIVE", "NEGATIVE"), up)
            .when(up.contains("POS"), F.lit("POSITIVE"))
            .otherwise(F.lit("NEGATIVE")))


def finite_or_null(c) -> Column:
    """The value when finite, else null (NaN and infinities are not stored)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def signed(sentiment, score) -> Column:
    """+score for POSITIVE, -score for NEGATIVE, 0.0 otherwise (never -0.0)."""
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    v = F.col(score) if isinstance(score, str) else score
    raw = (F.when(s == "POSITIVE", v)
           .when(s == "NEGATIVE", -v)
           .otherwise(F.lit(0.0)))
    raw = F.coalesce(raw, F.lit(0.0))
    return F.when(raw == 0.0, F.lit(0.0)).otherwise(raw)
