"""Corpus queries over stored tables: `fn(spark, base_dir) -> DataFrame`.

`base_dir` holds one Parquet dataset per table: `documents` (doc_id, text,
lang, source, n_chars), `labels` (doc_id, quality, toxic), `pages` (page_id,
url, html) and `benchmark` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.config import scratch_dir
from mailgraph.llm import (archives, decontamination, language, mixing, near_duplicates, phrases,
                           quality, repeated_text, toxicity)
from mailgraph.llm.tables import table

CAPTURE_DATE = "2024-01-01T00:00:00Z"


def _fold(id_column: str, folds: int):
    """A fixed part of the ids, for training and test sets."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document. A third of the documents is held out:
    the models learn from the others."""
    docs = table(spark, base, "documents")
    held_out = _fold("doc_id", 3) == 1
    models = language.train(docs.where(~held_out))
    return language.identified(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that occur in documents, and where."""
    return decontamination.leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def repeated_text_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without text that occurs earlier in the
    corpus: sizes and a digest."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return repeated_text.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return near_duplicates.near_duplicates(table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """All documents in the order of a mix of their sources, in which large
    sources are held back."""
    return mixing.mixed(table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document. The ranking learns from four
    fifths of the labels; the others are held out."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    ranking = quality.train(docs, table(spark, base, "labels").where(~held_out))
    return quality.scored(docs, ranking).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and read them back: each record's
    payload size and digest, and which record a revisit stands for."""
    folder = scratch_dir(spark, "archive")
    archives.write_archive(table(spark, base, "pages"), folder, CAPTURE_DATE)
    return archives.read_archive(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document and the number of its toxic
    passages. The word scores are learned from two thirds of the labels; the
    others are held out."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 3) == 1
    model = toxicity.train(docs, table(spark, base, "labels").where(~held_out))
    return toxicity.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, base, "documents"))
