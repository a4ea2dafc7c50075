"""Sentiment: scorer output normalization, the keyed email table,
signed sentiment, the lexicon scorer, the model scorer and summaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.config import PRIMARY_MODEL, SECONDARY_MODEL, ship_package
from mailgraph.functions import sentiment as S
from mailgraph.functions import text
from mailgraph.functions.dates import record_time
from mailgraph.operators.records import keep_latest
from mailgraph.schemas import SCORED_EMAIL_COLUMNS


def normalize_scores(scores: DataFrame, model: str | None = None) -> DataFrame:
    """One row per (doc_key, model): the latest scoring, label normalized,
    score null when missing, not finite, or when the label is null.

    With `model`, only that model's rows are kept and the latest is taken
    per doc_key, so the result is already partitioned by doc_key for a
    join with the email table.
    """
    if model is not None:
        latest = keep_latest(scores.where(F.col("model") == model), "doc_key", order=("scored_at",))
    else:
        latest = keep_latest(scores, ["doc_key", "model"], order=("scored_at",))
    sentiment = S.normalize_label("label")
    return latest.select(
        "doc_key", "model",
        sentiment.alias("sentiment"),
        F.when(sentiment.isNotNull(), S.finite_or_null("score")).alias("score"),
        "scored_at",
    )


def email_columns(dedup: DataFrame, carry=()) -> DataFrame:
    """The email table's record columns: send time as a timestamp, empty
    address lists as '', and the cleaned body. `carry` names extra columns
    to keep."""
    return dedup.select(
        "doc_id", "file_path", "message_id",
        record_time("sent_at").alias("sent_at"),
        "sender",
        F.coalesce("to", F.lit("")).alias("to"),
        F.coalesce("cc", F.lit("")).alias("cc"),
        F.coalesce("bcc", F.lit("")).alias("bcc"),
        "subject", "x_folder", "x_origin", "x_filename", "body", "body_length",
        text.clean_body("body").alias("clean_body"), *carry,
    )


def scored_emails(dedup: DataFrame, normalized_scores: DataFrame,
                  model: str = PRIMARY_MODEL, carry=()) -> DataFrame:
    """The keyed email table: one row per document, cleaned body, the
    model's sentiment and score, and the columns named in `carry`.

    Both are null when the body cleans to '' or the model has no row for the
    document. A label without a finite score stays, with a null score.
    """
    scores = (normalized_scores.where(F.col("model") == model)
              .select(F.col("doc_key").alias("doc_id"),
                      F.col("sentiment").alias("_sent"),
                      F.col("score").alias("_score")))
    joined = email_columns(dedup, carry).join(scores, "doc_id", "left")
    usable = F.col("clean_body") != ""
    return joined.select(
        *[c for c in SCORED_EMAIL_COLUMNS[:15]],
        F.when(usable, F.col("_sent")).alias("sentiment"),
        F.when(usable, F.col("_score")).alias("sentiment_score"),
        F.current_timestamp().alias("ingested_at"), *carry,
    )


def switched_to(emails: DataFrame, normalized_scores: DataFrame, model: str) -> DataFrame:
    """The email table with another model's sentiment and score wherever that
    model gave a label; `switched` tells which emails changed."""
    new = (normalized_scores.where((F.col("model") == model) & F.col("sentiment").isNotNull())
           .select(F.col("doc_key").alias("doc_id"), F.col("sentiment").alias("_sent"), F.col("score").alias("_score")))
    use = F.col("_sent").isNotNull() & (F.col("clean_body") != "")
    same = F.col("_sent").eqNullSafe(F.col("sentiment")) & F.col("_score").eqNullSafe(F.col("sentiment_score"))
    return (emails.join(new, "doc_id", "left").withColumn("switched", use & ~same)
            .withColumns({"sentiment": F.when(use, F.col("_sent")).otherwise(F.col("sentiment")),
                          "sentiment_score": F.when(use, F.col("_score")).otherwise(F.col("sentiment_score"))})
            .drop("_sent", "_score"))


def with_signed_sentiment(scored: DataFrame) -> DataFrame:
    return scored.withColumn("signed_sentiment", S.signed("sentiment", "sentiment_score"))


def signed_sentiment(scored: DataFrame) -> DataFrame:
    return with_signed_sentiment(scored).select(
        "doc_id", "sentiment", "sentiment_score", "signed_sentiment")


def lexicon_sentiment(bodies: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count lexicon words in each cleaned body.

    Tokens: lower-cased clean_body cut at every character outside a-z.
    One pass over the bodies: the tokens (one null for a body without any)
    are joined to the lexicon from the left, so every document stays, and
    hits are summed per document.
    """
    word = F.lower(text.strip_ws("word"))
    words = (lexicon.where(F.col("polarity").isin("positive", "negative"))
             .select(word.alias("word"),
                     (F.col("polarity") == "positive").cast("int").alias("p"),
                     (F.col("polarity") == "negative").cast("int").alias("n"))
             .where(F.col("word").isNotNull() & (F.col("word") != ""))
             .groupBy("word").agg(F.max("p").alias("p"), F.max("n").alias("n")))
    tokens = F.filter(F.split(F.lower("clean_body"), "[^a-z]+"), lambda t: F.length(t) > 0)
    counted = (bodies.select("doc_id", F.explode_outer(tokens).alias("word"))
               .join(words, "word", "left").groupBy("doc_id")
               .agg(F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("pos_hits"),
                    F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("neg_hits")))
    p, n = F.col("pos_hits"), F.col("neg_hits")
    sentiment = (F.when(p > n, F.lit("POSITIVE")).when(n > p, F.lit("NEGATIVE")))
    return counted.select(
        "doc_id", "pos_hits", "neg_hits", sentiment.alias("sentiment"),
        F.when(sentiment.isNotNull(), F.greatest(p, n) / (p + n)).alias("sentiment_score"))


# --- pretrained model scorer -------------------------------------------------

ClassifierFactory = Callable[[], Callable[[list], list]]


def model_scores_column(texts, factory: ClassifierFactory, batch_size: int = 64):
    """Struct (label, score) from a two-class text classifier, evaluated in
    an iterator pandas UDF on the executors: the factory is called once per
    task, texts go to it in batches of `batch_size`, and empty texts are
    never sent (null label and score)."""
    out_type = T.StructType([T.StructField("label", T.StringType()),
                             T.StructField("score", T.DoubleType())])

    @F.pandas_udf(out_type)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = factory()
        for texts_ in batches:
            labels = [None] * len(texts_)
            scores = [None] * len(texts_)
            todo = [(i, t) for i, t in enumerate(texts_) if isinstance(t, str) and t]
            for start in range(0, len(todo), batch_size):
                chunk = todo[start:start + batch_size]
                outputs = classify([t for _, t in chunk])
                for (i, _), out in zip(chunk, outputs):
                    labels[i] = str(out["label"])
                    scores[i] = float(out["score"])
            yield pd.DataFrame({"label": labels, "score": scores})

    return score(texts)


def _model_columns(m) -> list:
    sentiment = S.normalize_label(m["label"])
    return [sentiment.alias("sentiment"),
            F.when(sentiment.isNotNull(), S.finite_or_null(m["score"])).alias("sentiment_score")]


def model_sentiment(bodies: DataFrame, factory: ClassifierFactory,
                    batch_size: int = 64) -> DataFrame:
    """Score each clean_body with a two-class text classifier; labels are
    normalized as scorer labels are."""
    ship_package(bodies.sparkSession)
    scored = bodies.select("doc_id", "clean_body",
                           model_scores_column(F.col("clean_body"), factory, batch_size).alias("m"))
    return scored.select("doc_id", "clean_body", *_model_columns(F.col("m")))


def scored_with_model(dedup: DataFrame, factory: ClassifierFactory,
                      batch_size: int = 64) -> DataFrame:
    """The email table scored live by a classifier instead of stored scores
    (the stream's production path)."""
    ship_package(dedup.sparkSession)
    emails = email_columns(dedup)
    m = model_scores_column(F.col("clean_body"), factory, batch_size)
    scored = emails.withColumn("m", m)
    sentiment, score = _model_columns(F.col("m"))
    return scored.select(*SCORED_EMAIL_COLUMNS[:15], sentiment, score,
                         F.current_timestamp().alias("ingested_at"))


def scorer_agreement(normalized_scores: DataFrame, model_a: str = PRIMARY_MODEL,
                     model_b: str = SECONDARY_MODEL) -> DataFrame:
    """Confusion table of two scorers' labels on documents both scored."""
    a = (normalized_scores.where((F.col("model") == model_a) & F.col("sentiment").isNotNull())
         .select("doc_key", F.col("sentiment").alias("sentiment_a")))
    b = (normalized_scores.where((F.col("model") == model_b) & F.col("sentiment").isNotNull())
         .select("doc_key", F.col("sentiment").alias("sentiment_b")))
    counts = (a.join(b, "doc_key").groupBy("sentiment_a", "sentiment_b")
              .agg(F.count("*").alias("n_docs")))
    # At most four label pairs, so the total runs over a bounded set.
    total = F.sum("n_docs").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_docs") / total)


def sentiment_distribution(scored: DataFrame, top: int = 10) -> DataFrame:
    """Emails per sentiment label with each label's share of the returned
    labels' total (top labels by count, ties by label)."""
    counts = (scored.where(F.col("sentiment").isNotNull())
              .groupBy("sentiment").agg(F.count("*").alias("n_emails"))
              .orderBy(F.col("n_emails").desc(), F.col("sentiment")).limit(top))
    return counts.withColumn(
        "share", F.col("n_emails") / F.sum("n_emails").over(Window.partitionBy()))


def sender_sentiment(scored: DataFrame) -> DataFrame:
    """Per sender: mail count, scored count, mean signed sentiment and span."""
    s = with_signed_sentiment(scored).withColumn("sender_norm", text.norm_address("sender"))
    return (s.where(F.col("sender_norm").isNotNull() & F.col("sender_norm").contains("@"))
            .groupBy("sender_norm")
            .agg(F.count("*").alias("n_emails"),
                 F.count("sentiment").alias("n_scored"),
                 F.avg("signed_sentiment").alias("avg_signed"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at")))


def sentiment_by_month(scored: DataFrame) -> DataFrame:
    """Per calendar month of sent_at (UTC): mail count, scored count and
    mean signed sentiment (unscored mail counts 0.0). Mail without a send
    time is left out. One aggregation over a month key."""
    s = with_signed_sentiment(scored).where(F.col("sent_at").isNotNull())
    return (s.groupBy(F.date_trunc("month", "sent_at").alias("month"))
            .agg(F.count("*").alias("n_emails"),
                 F.count("sentiment").alias("n_scored"),
                 F.avg("signed_sentiment").alias("avg_signed")))
