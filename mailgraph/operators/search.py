"""Full-text search over mail, ranked by BM25.

The index is made once and stored. Mail is numbered in segments of one Arrow
batch each; a row of the index holds a word's mail in one segment as short lists
of numbers, so that the index stays smaller than the mail. Rows are sorted by
word: a search opens only the parts of the index that hold its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.operators.lineage import cut

# Saturation of repeated words, and how much an email's length matters.
K1 = 1.2
B = 0.75


def words_of(text: Column) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of mail (doc_id, words) a row for each word, and one without a
    word that lists the ids. Mail is numbered in the order of its ids."""
    for i, batch in enumerate(batches):
        batch = batch.take(pc.sort_indices(batch.column("doc_id")))
        words = batch.column("words")
        n_words = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        mail = np.repeat(np.arange(batch.num_rows), n_words)
        found, times = np.unique(coded.indices.to_numpy(zero_copy_only=False) * np.int64(max(1, batch.num_rows))
                                 + mail, return_counts=True)
        word, mail = np.divmod(found, max(1, batch.num_rows))
        held = np.bincount(word, minlength=len(coded.dictionary))
        starts = np.concatenate([[0], np.cumsum(held), [len(found)]])
        numbers = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32()))
                   for x in (mail, times, n_words[mail])]
        texts = pa.array([*coded.dictionary.to_pylist(), None], pa.string())
        ids = pa.array([None] * len(held) + [batch.column("doc_id").to_pylist()], pa.list_(pa.string()))
        segment = TaskContext.get().partitionId() << 32 | i
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment] * len(texts), pa.int64()), texts, *numbers, ids],
            ["segment", "word", "mail", "times", "n_words", "doc_ids"])


def search_index(dedup: DataFrame) -> dict[str, DataFrame]:
    """The tables of the index over subject and body: `search_postings` (per word
    and segment the numbers of the mail that holds the word, how often it does,
    and its length in words), `search_mail` (the ids behind the numbers),
    `search_words` (emails per word) and `search_size` (emails with a word, and
    their words in all)."""
    ship_package(dedup.sparkSession)
    words = words_of(F.concat_ws(" ", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit(""))))
    # computed once, as all tables must agree on the numbers
    made = cut(dedup.select("doc_id", words.alias("words")).where(F.size("words") > 0).mapInArrow(
        _segments, "segment long, word string, mail array<int>, times array<int>, n_words array<int>, "
                   "doc_ids array<string>"))
    postings = made.where("word IS NOT NULL").drop("doc_ids")
    in_all = F.aggregate("times", F.lit(0).cast("long"), lambda total, x: total + x)
    return {
        # ranges of (word, segment): a word that most mail holds fills many of them
        "search_postings": postings.repartitionByRange("word", "segment").sortWithinPartitions("word", "segment"),
        "search_mail": made.where("word IS NULL").select("segment", F.posexplode("doc_ids").alias("mail", "doc_id")),
        "search_words": (postings.groupBy("word").agg(F.sum(F.size("mail")).alias("n_emails"))
                         .repartitionByRange("word").sortWithinPartitions("word")),
        "search_size": made.agg(F.sum(F.when(F.col("word").isNull(), F.size("doc_ids"))).alias("n_emails"),
                                F.sum(in_all).alias("n_words"))}


def search(index: dict[str, DataFrame], searches: Sequence[str], n: int = 10) -> DataFrame:
    """The `n` most relevant emails of each search, best first."""
    postings, words = index["search_postings"], index["search_words"]
    size = index["search_size"].first()
    n_emails, n_words = size["n_emails"] or 0, size["n_words"] or 1
    spark = postings.sparkSession
    asked = (spark.createDataFrame([(s,) for s in sorted(set(searches))], "search string")
             .select("search", F.explode(F.array_distinct(words_of(F.col("search")))).alias("word")))
    # the words as literals, so that the filter reaches the stored index
    terms = sorted({r["word"] for r in asked.collect()})
    counts = asked.join(words.where(F.col("word").isin(terms)), "word")
    rarity = F.log(1 + (n_emails - F.col("n_emails") + 0.5) / (F.col("n_emails") + 0.5))
    length = F.col("hit.n_words").cast("long") * n_emails / n_words
    score = F.col("rarity") * F.col("hit.times") / (F.col("hit.times") + K1 * (1 - B + B * length))
    # numbers follow the ids, so equal scores of a segment need no ids yet
    in_segment = Window.partitionBy("search", "segment").orderBy(F.desc("score"), "mail")
    found = (postings.where(F.col("word").isin(terms))
             .join(F.broadcast(counts.select("search", "word", rarity.alias("rarity"))), "word")
             .repartition("search", "segment")
             .select("search", "segment", "rarity", F.explode(F.arrays_zip("mail", "times", "n_words")).alias("hit"))
             .groupBy("search", "segment", F.col("hit.mail").alias("mail"))
             .agg(F.round(F.sum(score), 6).alias("score")).where("score > 0")
             .withColumn("rank", F.row_number().over(in_segment)).where(F.col("rank") <= n).drop("rank"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    return (index["search_mail"].join(F.broadcast(found), ["segment", "mail"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("search", "rank", "doc_id", "score"))
