"""A light sentiment scorer that learns from a larger model's stored labels.

Bodies become counts of their frequent words, and a logistic regression fitted
by Spark tells the labels apart. Its penalty drops words that carry no
sentiment. The fitted pipeline is saved like any Spark ML model, so later mail
can be scored without training again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = 1 << 16  # most words of a model
LEAST_SHARE = 0.002  # of the learned mail that must hold a word
PENALTY = 0.005


def held_out(doc_id="doc_id") -> F.Column:
    """A fixed part of the mail, about three in sixteen, kept for testing."""
    return F.substring(F.md5(doc_id), 1, 1).isin("0", "1", "2")


def _with_words(emails: DataFrame) -> DataFrame:
    return emails.withColumn("words", F.filter(
        F.split(F.lower("clean_body"), r"[^\p{L}\p{N}']+"), lambda w: w != ""))


def train(emails: DataFrame) -> PipelineModel | None:
    """Fit on all `emails` (clean_body, sentiment) with a label and a body.
    Without any there is no model."""
    learn = (emails.where("clean_body <> '' AND sentiment IS NOT NULL")
             .select("clean_body", (F.col("sentiment") == "POSITIVE").cast("double").alias("label"),
                     F.lit(1.0).alias("weight")))
    if learn.isEmpty():
        return None
    # both labels exist, if only with next to no weight
    both = emails.sparkSession.createDataFrame([("", 0.0, 1e-6), ("", 1.0, 1e-6)], learn.schema)
    steps = [CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=LEAST_SHARE),
             LogisticRegression(weightCol="weight", regParam=PENALTY, elasticNetParam=1.0, maxIter=50)]
    return Pipeline(stages=steps).fit(_with_words(learn.unionByName(both)))


def scored(emails: DataFrame, model: PipelineModel | None) -> DataFrame:
    """`emails` with `prob_positive` and `predicted`, both null for an empty
    body or without a model."""
    if model is None:
        return emails.withColumns({"prob_positive": F.lit(None).cast("double"),
                                   "predicted": F.lit(None).cast("string")})
    rows = model.transform(_with_words(emails)).withColumn("prob_positive", F.when(
        F.col("clean_body") != "", vector_to_array("probability")[1]))
    label = F.when(F.col("prob_positive") >= 0.5, "POSITIVE").when(F.col("prob_positive") < 0.5, "NEGATIVE")
    return rows.withColumn("predicted", label).select(*emails.columns, "prob_positive", "predicted")


def accuracy(rows: DataFrame) -> DataFrame:
    """One row on the held-out mail of `rows` (held_out, sentiment, predicted):
    how much of it has a label, and the share predicted right."""
    known = rows.where("held_out AND sentiment IS NOT NULL AND predicted IS NOT NULL")
    return known.agg(F.count("*").alias("n_held_out"),
                     F.avg((F.col("sentiment") == F.col("predicted")).cast("double")).alias("accuracy"))
