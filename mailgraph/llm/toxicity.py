"""Toxic passages by maximum-scoring segments.

1. Every word gets its log-odds of coming from a toxic text. Its counts are
   smoothed by a Dirichlet prior around those of its beginning (six bytes,
   then four, then all words), so that rare and unseen inflections count too.
   Toxic texts count once per neighbourhood of the word: copies of one text
   or passage are one witness.
2. A text is a row of such scores. Words without evidence score a little
   below zero, and one linear scan finds every segment that no longer or
   shorter one beats: the passages.
3. By extreme-value theory, chance makes K n exp(-s) segments of score s or
   more in a clean text of n words. K is fitted on clean texts that were kept
   out of step 1. A text's evidence is minus the logarithm of the probability
   that chance makes its significant passages, and its score the probability
   of the toxic label at that evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.lexicons import looked_up, position, word_places
from mailgraph.llm.tables import stored

STEMS = (6, 4)  # bytes
PRIOR = 20.0  # word-document pairs that a prior weighs
LEAST = 1.5  # log-odds from which a word is evidence
CALIBRATION = 4  # one labelled text in so many is kept for step 3
SAMPLE_PER_LABEL = 200_000  # most labelled texts of each label to learn from
PART_ENTRIES = 4_000_000  # lexicon entries held by a task at a time
CHANCE = 0.05  # expected number of chance segments at which one is significant
CUT = 0.7

_U64 = np.uint64
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


class Lexicon(NamedTuple):
    """Log-odds of words and stems (columns key, value and part), in `parts`
    parts, and the score of all other words."""

    entries: DataFrame
    parts: int
    other: float


class Model(NamedTuple):
    """A lexicon, the constant K, the toxic share of the labels and the mean
    evidence of toxic texts."""

    lexicon: Lexicon
    k: float
    share: float
    toxic_evidence: float


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Per word: the place of its first byte and the hashes of its shortest
    stem up to the whole word. Then each row's first word."""
    data, offsets = batches.text_buffer(part.column("text"))
    data = _LETTERS[data]
    starts, ends = word_places(data, offsets)
    hashes, first = batches.word_hashes(data, offsets)
    levels = [hashes]
    for i, size in enumerate(STEMS, 1):
        long = ends - starts > size
        behind = np.zeros(len(data) + 1, np.int8)  # 1 from a stem's end to its word's
        behind[starts[long] + size] += 1
        behind[ends[long]] -= 1
        cut = np.where(np.cumsum(behind[:-1], dtype=np.int8) > 0, np.uint8(32), data)
        levels.append(batches.mix(batches.word_hashes(cut, offsets)[0] + _U64(i)))
    return starts, levels[::-1], first


def _count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents that hold a word, by label. Those of toxic texts come
    with a hash of the word's neighbours."""
    for batch in rows:
        for part in batches.slices(batch, "text"):
            _, levels, first = _words(part)
            words = levels[-1]
            owner = np.repeat(np.arange(part.num_rows), np.diff(first))
            toxic = np.asarray(part.column("toxic")) > 0
            around = np.concatenate([np.zeros(1, _U64), words, np.zeros(1, _U64)])
            around = batches.mix(around[:-2] + batches.mix(around[2:]))
            around[~toxic[owner]] = 0
            _, once = np.unique(batches.mix(words + owner.astype(_U64)), return_index=True)
            _, at, count = np.unique(batches.mix(words[once] ^ around[once]), return_index=True,
                                     return_counts=True)
            at = once[at]
            bad = toxic[owner[at]]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column[at].view(np.int64)) for column in (*levels, around)),
                 pa.array(bad.astype(np.int64)), pa.array(np.where(bad, 0, count))],
                ["stem0", "stem1", "word", "around", "bad", "good"])


def _smoothed(counts: DataFrame, parent) -> DataFrame:
    """`share`: the toxic share of `counts`, with `parent` as its prior mean."""
    return counts.withColumn("share", (F.col("bad") + PRIOR * parent)
                             / (F.col("bad") + F.col("good") + PRIOR))


def learn_lexicon(texts: DataFrame, part_entries: int = PART_ENTRIES) -> Lexicon:
    """Learn from all `texts` (text, toxic 0 or 1)."""
    word = ["stem0", "stem1", "word"]
    counts = stored(texts.select("text", "toxic").mapInArrow(
        _count, "stem0 long, stem1 long, word long, around long, bad long, good long")
        .groupBy(*word, "around").agg(F.max("bad").alias("bad"), F.sum("good").alias("good"))
        .groupBy(*word).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    bad, good = total["bad"] or 0, total["good"] or 0
    base = (bad + 1) / (bad + good + 2)
    sums = [F.sum(c).alias(c) for c in ("bad", "good")]
    first = _smoothed(counts.groupBy("stem0").agg(*sums), F.lit(base))
    second = _smoothed(counts.groupBy("stem0", "stem1").agg(*sums).join(
        first.select("stem0", F.col("share").alias("above")), "stem0"), F.col("above"))
    words = _smoothed(counts.join(
        second.select("stem0", "stem1", F.col("share").alias("parent"), "above"),
        ["stem0", "stem1"]), F.col("parent"))

    def weight(share):
        return F.log(share / (1 - share)) - float(np.log(base / (1 - base)))

    # an entry without evidence stays if a stem of it has some, and overrules it
    levels = [(first, "stem0", ["share"]), (second, "stem1", ["share", "above"]),
              (words, "word", ["share", "parent", "above"])]
    entries = None
    for rows, key, shares in levels:
        rows = rows.where(F.greatest(F.lit(-1e9), *(weight(F.col(c)) for c in shares)) >= LEAST).select(
            F.col(key).alias("key"), "stem0", weight(F.col("share")).alias("weight"),
            *(F.when(F.lit(key == "word") & (weight(F.col("share")) >= LEAST), F.col(c)).alias(c)
              for c in ("bad", "good")))
        entries = rows if entries is None else entries.unionByName(rows)
    entries = stored(entries)
    found = entries.agg(F.count("*"), F.sum("bad"), F.sum("good")).first()
    parts = max(1, -(-found[0] // part_entries))
    # how much rarer words without evidence are in toxic texts
    rest = [(n - (k or 0) + 1) / (n + 2) for n, k in ((bad, found[1]), (good, found[2]))]
    return Lexicon(entries.select("key", F.col("weight").alias("value"),
                                 F.pmod("stem0", F.lit(parts)).alias("part")),
                   parts, float(min(np.log(rest[0] / rest[1]), -0.01)))


_HITS = np.dtype([("words", "<i8"), ("word", "<i8"), ("byte", "<i8"), ("score", "<f8")])


def _find(part: pa.RecordBatch, keys: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """Each text's words with evidence: their places and scores."""
    starts, levels, first = _words(part)
    offsets = batches.text_buffer(part.column("text"))[1]
    score = np.zeros(len(starts))
    for level in levels:  # the longest known form decides
        at, known = position(keys, level)
        score[known] = weights[at[known]]
    at = np.flatnonzero(score >= LEAST)
    row = np.searchsorted(first, at, "right") - 1
    hits = np.zeros(len(at), _HITS)
    hits["words"], hits["word"] = np.diff(first)[row], at - first[row]
    hits["byte"], hits["score"] = starts[at] - offsets[row], score[at]
    ends = np.searchsorted(row, np.arange(part.num_rows + 1))
    return [hits[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first hit, last hit, score), of a row
    of words with `scores` at `places` and `other` (below 0) elsewhere.

    Of every segment, `found` holds the sums of scores before and behind it
    and the latest segment that began lower, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for i, (place, score) in enumerate(zip(places, scores)):
        start, low = i, total + other * (place - last - 1)
        total, last = low + score, place
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, low, j_next = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = j_next
        found.append((start, i, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _segments_of(packed: bytes, other: float) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
    hits = np.sort(np.frombuffer(packed, _HITS), order="word")
    return hits, segments(hits["word"].tolist(), hits["score"].tolist(), other)


def evidence(scores: list[float], words: int, k: float) -> float:
    """Minus the logarithm of the probability that a clean text of so many
    words has segments with these scores: the significant ones by the sum of
    their scores, or the best one."""
    if not scores:
        return 0.0
    above = sorted((s - np.log(k * words) for s in scores), reverse=True)
    best = -np.log(-np.expm1(-np.exp(-above[0]))) if above[0] < 30 else above[0]
    total, orders = 0.0, 0.0
    for r, s in enumerate(above, 1):
        if s <= -np.log(CHANCE):
            break
        total += s
        if r > 1:
            orders += np.log(r * (r - 1))
            best = max(best, total + orders - (r - 1) * np.log(total))
    return float(max(best, 0.0))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", per_label: int = SAMPLE_PER_LABEL,
          part_entries: int = PART_ENTRIES) -> Model:
    """Learn from `labels` (id, 1 toxic or 0 not; others are ignored). At most
    `per_label` rows of each label are used, in the order of a hash of their
    ids, so texts need not be shuffled to meet them; the toxic share is counted
    over all. Without labels of both kinds every text scores 0."""
    ship_package(docs.sparkSession)
    quoted = batches.quoted
    labels = labels.select(F.col(quoted(id_column)).alias("id"),
                           F.col(quoted(label_column)).cast("int").alias("toxic")).where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(per_label)
              for label in (0, 1)]
    texts = stored(docs.select(F.col(quoted(id_column)).alias("id"), F.col(quoted(text_column)).alias("text"))
                   .join(F.broadcast(picked[0].unionByName(picked[1])), "id").where("text IS NOT NULL")
                   .select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0).alias("kept")))
    lexicon = learn_lexicon(texts.where("NOT kept"), part_entries)
    other = lexicon.other

    def measure(rows: pa.RecordBatch, found: list[bytes]) -> list:
        best = [max((s for _, _, s in _segments_of(x, other)[1]), default=0.0) for x in found]
        return [np.diff(_words(rows)[2]), pa.array(best, pa.float64())]

    seen = stored(looked_up(texts.where("kept"), "text", lexicon.entries, lexicon.parts, _find,
                            "words long, best double", measure)
                  .select("toxic", "words", "best").where("words > 0"))
    clean = seen.where("toxic = 0").agg(F.count("*"), F.sum(F.col("words") * F.exp(-F.col("best")))).first()
    k = (clean[0] + 1) / ((clean[1] or 0.0) + 100.0)  # one text of 100 words as a prior
    # a toxic text's evidence is near its best score, less the logarithm of k n
    above = F.greatest(F.lit(0.0), F.col("best") - F.log(F.lit(k) * F.col("words")))
    toxic = seen.where("toxic = 1").agg(F.avg(above)).first()[0]
    share = counts[1] / sum(counts.values()) if len(counts) == 2 else 0.0
    return Model(lexicon, k, share, max(2.0, toxic or 0.0))


def scored(docs: DataFrame, model: Model, text_column: str = "text", column: str = "score",
           passages_column: str = "passages") -> DataFrame:
    """`docs` with the probability that the text is toxic in `column`, and all
    significant passages in `passages_column`: the places of the first
    character and of the one behind the last, and the score. (Columns of these
    names are replaced.) Null texts and texts without words score as texts
    without passages."""
    ship_package(docs.sparkSession)
    lexicon, k, share, mean = model
    other = lexicon.other

    def judge(rows: pa.RecordBatch, found: list[bytes]) -> list:
        data, offsets = batches.text_buffer(rows.column("text"))
        scores, passages = [], []
        for i, packed in enumerate(found):
            hits, best = _segments_of(packed, other)
            words = int(hits["words"][0]) if len(hits) else 0
            z = evidence([s for _, _, s in best], words, k)
            odds = share / (1 - share) / mean * np.exp(min(z * (1 - 1 / mean), 500.0))
            scores.append(odds / (1 + odds))
            text, significant = data[offsets[i]:offsets[i + 1]], []
            for a, b, s in best:
                if k * words * np.exp(-s) < CHANCE:
                    start, end = hits["byte"][a], hits["byte"][b]
                    while end < len(text) and _LETTERS[text[end]] != 32:
                        end += 1
                    before, within = (int((x & 0xC0 != 0x80).sum()) for x in (text[:start], text[start:end]))
                    significant.append({"start": before, "end": before + within, "score": s})
            passages.append(significant)
        return [pa.array(scores, pa.float64()), pa.array(passages, pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))]

    return looked_up(docs, text_column, lexicon.entries, lexicon.parts, _find, f"{batches.quoted(column)} double, "
                     f"{batches.quoted(passages_column)} array<struct<start: bigint, end: bigint, "
                     "score: double>>", judge)
