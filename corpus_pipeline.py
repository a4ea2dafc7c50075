"""From raw documents to a training mix.

`STAGES` lists the steps in order. Each takes (spark, docs, sf_dir), works on
all documents that the step before it kept, and returns a DataFrame, which is
stored before the next step reads it. `docs` has the columns doc_id, text,
lang, source and n_chars; `sf_dir` holds the tables `labels` and `benchmark`.

Documents without a doc_id take part in all steps and keep their null. Of rows
that repeat a doc_id and text (or a text without a doc_id), one is kept; rows
that share a doc_id but not the text are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailgraph.llm import (decontamination, mixing, near_duplicates, quality, repeated_text)
from mailgraph.llm.tables import stored, table

# Characters of a found benchmark item from which on it tells of a leak. Any
# text may hold a shorter one ("yes", "a number") by chance.
LEAST_LEAK = 12


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with `key`, the same only for rows of equal doc_id and text: the
    doc_id or, without one and for all but one of the texts that share one, a
    number above usual ids that is made from both."""
    mark = F.xxhash64("text")
    shared = stored(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("shared_id"))
                    .agg(F.min(mark).alias("first"), F.max(mark).alias("last"))
                    .where("first <> last").drop("last"))
    made = F.lit(1 << 62) + F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1))
    own = F.col("doc_id").isNotNull() & (F.col("first").isNull() | (F.col("first") == mark))
    return (docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left")
            .withColumn("key", F.when(own, F.col("doc_id").cast("long")).otherwise(made))
            .drop("shared_id", "first"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    ranking = quality.train(docs, table(spark, sf_dir, "labels"))
    return (quality.scored(docs, ranking, column="quality score")
            .where(F.col("quality score") >= quality.CUT).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id,
    and of rows that repeat an id and text keep one."""
    docs = _keyed(docs)
    groups = near_duplicates.near_duplicates(docs, "key")
    kept = docs.join(groups.where("kept").select("key").distinct(), "key", "left_semi")
    same = Window.partitionBy("key", "text").orderBy("source", "lang")
    return (kept.withColumn("copy", F.row_number().over(same)).where("copy = 1")
            .select(*(c for c in docs.columns if c != "key")))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text that occurs earlier in the corpus. A document goes only if
    such text was all it held."""
    cut = repeated_text.without_repeats(_keyed(docs), "key").where(
        "n_removed = 0 OR trim(kept_text) <> ''")
    kept = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars"))
    return (cut.withColumns({"text": kept, "n_chars": size.cast("long")})
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark of at least
    LEAST_LEAK characters."""
    keyed = _keyed(docs)
    found = decontamination.leaks(keyed, table(spark, sf_dir, "benchmark"), "key").where(
        F.col("stop") - F.col("start") >= LEAST_LEAK)
    return keyed.join(stored(found.select("key").distinct()), "key",
                      "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order all documents as a mix of their sources."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_text", cut_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix made from the table `documents` of `sf_dir`."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
