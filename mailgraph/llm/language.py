"""Language identification by interpolated Kneser-Ney character models.

Texts are read as lower-case letters with one gap between words. For each
language the counts of all four-letter strings give a Kneser-Ney model: the
highest order discounts the counts themselves, the lower ones discount the
number of different letters seen in front. A text gets the language with the
lowest cross-entropy per letter.

The models are made by Spark from all strings and grow with the corpus. A log
probability is a sum: that of the single letter, plus what each longer string
and its context add to it (nothing if a language doesn't have them). So the
strings can be dealt by hash to parts of bounded size, and texts be scored
part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.tables import stored

ORDER = 4
# Values (one per string or context and language) in a part of the models.
PART_VALUES = 2_000_000
UNKNOWN = "und"
# Letters that count as independent evidence in the score, and by how many
# standard errors a text may exceed its language's usual cross-entropy.
EVIDENCE = 50
TOLERANCE = 6.0

_U64 = np.uint64
_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def strings(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-letter strings that end at each letter or gap of all
    texts, 16 bits a letter, and the text that each belongs to."""
    texts = [(t or "").lower() for t in part.column("text").to_pylist()]
    sizes = [len(t) + 1 for t in texts]
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_LETTER[codes], codes, 0)
    codes = np.where(codes > 0xFFFF, codes * np.uint32(40503) & np.uint32(0xFFFF) | np.uint32(1),
                     codes)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    owner = np.repeat(np.arange(len(texts)), sizes)[keep]
    codes = codes[keep].astype(_U64)
    packed = codes.copy()
    for back in range(1, ORDER):
        moved = codes[:-back] << _U64(16 * back)
        packed[back:] |= np.where(owner[back:] == owner[:-back], moved, _U64(0))
    # a gap in front of the first letter predicts nothing
    real = (codes != 0) | (packed != 0)
    return packed[real], owner[real]


def _tallies(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def merged(*pairs):
        keys, at = np.unique(np.concatenate([p[0] for p in pairs]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([p[1] for p in pairs])).astype(np.int64)

    for batch in rows:
        for part in batches.slices(batch, "text"):
            packed, owner = strings(part)
            langs = part.column("lang").to_pylist()
            names = sorted(set(langs))
            index = np.array([names.index(x) for x in langs])[owner]
            for i, name in enumerate(names):
                keys, n = np.unique(packed[index == i], return_counts=True)
                sums[name] = merged(sums[name], (keys, n)) if name in sums else (keys, n)
    for name, (keys, n) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
            ["lang", "string", "n"])


class SortedHashes:
    """Distinct packed strings as a sorted array of their hashes. A table of
    where each leading bit pattern starts leaves a step or two per search."""

    def __init__(self, packed: np.ndarray) -> None:
        hashes = batches.mix(packed)
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], _U64(2 ** 64 - 1))
        bits = max(1, len(packed).bit_length())
        self.shift = _U64(64 - bits)
        self.starts = np.searchsorted(self.hashes[:-1] >> self.shift, np.arange(1 << bits))

    def find(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each string's place in the array, and whether it is there."""
        wanted = batches.mix(packed)
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        return np.minimum(at, len(self.order) - 1), self.hashes[at] == wanted


def _mask(size: int) -> int:
    """The bits of a packed string's last `size` letters."""
    return (1 << 16 * size) - 1


class Addends(NamedTuple):
    """What strings or contexts add to log probabilities: those of the i-th
    key, by language, stand from `first[i]` to `first[i + 1]`."""

    keys: SortedHashes
    first: np.ndarray
    langs: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, packed: np.ndarray, langs: np.ndarray, values: np.ndarray) -> Addends:
        order = np.argsort(batches.mix(packed))
        packed = packed[order]
        new = np.ones(len(packed), bool)
        new[1:] = packed[1:] != packed[:-1]
        first = np.flatnonzero(new)
        return cls(SortedHashes(packed[first]), np.append(first, len(packed)), langs[order],
                   values[order])

    def add(self, packed: np.ndarray, logs: np.ndarray) -> None:
        at, found = self.keys.find(packed)
        rows = np.flatnonzero(found)
        start = self.first[at[rows]]
        sizes = self.first[at[rows] + 1] - start
        entry = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        logs[np.repeat(rows, sizes), self.langs[entry]] += self.values[entry]


class LanguageModels(NamedTuple):
    """`strings` and `logs` hold the lowest order, single letters, with a
    column per language, and `unseen` the log probabilities of other letters.
    Each of `parts` has two `Addends` per higher order, highest first: of
    strings and of contexts."""

    languages: list[str]
    strings: list[SortedHashes]
    logs: np.ndarray
    unseen: np.ndarray
    usual: np.ndarray
    spread: np.ndarray
    parts: list[Broadcast]

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """Log probability of each string's last letter, per language."""
        at, found = self.strings[-1].find(packed & _U64(_mask(1)))
        logs = np.where(found[:, None], self.logs[at], self.unseen)
        for part in self.parts:
            for i, addends in enumerate(part.value):
                own = packed & _U64(_mask(ORDER - i // 2))
                addends.add(own >> _U64(16) if i % 2 else own, logs)
        return logs


def _probabilities(counts: DataFrame, lower: DataFrame, size: int) -> DataFrame:
    """Probability `p` of each string's last letter, from the counts of
    strings of `size` letters and the probabilities of the order below. The
    string that `leads` stands for its context."""
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discounts = counts.groupBy("lang").agg(F.least(F.lit(0.9), F.greatest(
        F.lit(0.1), once / F.greatest(once + 2 * twice, F.lit(1)))).alias("discount"))
    same = Window.partitionBy("lang", "context")
    return (counts.join(F.broadcast(discounts), "lang")
            .withColumn("suffix", F.col("string").bitwiseAND(F.lit(_mask(size - 1))))
            .join(lower.select("lang", F.col("string").alias("suffix"), F.col("p").alias("lower")),
                  ["lang", "suffix"])
            .withColumn("context", F.shiftrightunsigned("string", 16))
            .withColumns({"total": F.sum("n").over(same), "kinds": F.count("*").over(same),
                          "leads": F.col("string") == F.min("string").over(same)})
            .withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total"))
            .withColumn("p", (F.col("n") - F.col("discount")) / F.col("total")
                        + F.col("weight") * F.col("lower"))
            .select("lang", "string", "context", "leads", "n", "weight", "lower", "p"))


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
          part_values: int = PART_VALUES) -> LanguageModels:
    """Models from all strings of all documents with a language. The driver
    holds one part of about `part_values` values at a time."""
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    counts = {ORDER: stored(labelled.where("lang IS NOT NULL AND text IS NOT NULL")
                            .mapInArrow(_tallies, "lang string, string long, n long")
                            .groupBy("lang", "string").agg(F.sum("n").alias("n")))}
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("string").bitwiseAND(F.lit(_mask(size))).alias("string")
        counts[size] = stored(counts[size + 1].groupBy("lang", shorter)
                              .agg(F.count("*").alias("n")))
    languages = sorted(r["lang"] for r in counts[1].select("lang").distinct().toLocalIterator())
    none = np.zeros(0)
    if not languages:
        return LanguageModels([], [SortedHashes(np.zeros(1, _U64))], np.zeros((1, 0)), none, none,
                              none, [])
    number = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).cast("int")
    floor = 1 / (counts[1].select("string").distinct().count() + 1)
    level = counts[1].select("lang", F.lit(0).cast("long").alias("string"),
                             F.lit(floor).alias("p")).distinct()
    addends = []
    for size in range(1, ORDER + 1):
        level = stored(_probabilities(counts[size], level, size))
        if size == 1:
            letters = level.select("string", number.alias("lang"), "p", "weight").toArrow()
            continue
        kind = 2 * (ORDER - size)
        addends += [
            level.select(F.lit(kind).alias("kind"), "string", number.alias("lang"),
                         F.log(F.col("p") / (F.col("weight") * F.col("lower"))).alias("value")),
            level.where("leads").select(F.lit(kind + 1), "context", number, F.log("weight"))]
    values = reduce(DataFrame.union, addends)

    lang = letters["lang"].to_numpy()
    found, row = np.unique(letters["string"].to_numpy().astype(_U64), return_inverse=True)
    unseen = np.zeros(len(languages))
    unseen[lang] = np.log(letters["weight"].to_numpy() * floor)
    logs = np.tile(unseen, (len(found), 1))
    logs[row, lang] = np.log(letters["p"].to_numpy())
    single = SortedHashes(found)

    log, n = F.log("p"), F.col("n")
    seen = level.groupBy(number.alias("lang")).agg(
        (F.sum(n * log) / F.sum(n)).alias("mean"),
        (F.sum(n * log * log) / F.sum(n)).alias("square")).orderBy("lang").toArrow()
    mean, square = seen["mean"].to_numpy(), seen["square"].to_numpy()
    return LanguageModels(languages, [single], logs[single.order], unseen, -mean,
                          np.sqrt(np.maximum(square - mean ** 2, 0)), _parts(values, part_values))


def _parts(values: DataFrame, part_values: int) -> list[Broadcast]:
    """The values dealt by their strings' hashes, each part broadcast."""
    parts = -(-values.count() // part_values)
    if parts > 1:
        # sorted, so that reading a part skips the files of others
        values = stored(values.withColumn("part", F.pmod(F.xxhash64("string"), F.lit(parts)))
                        .repartitionByRange(parts, "part").sortWithinPartitions("part"))
    shared = []
    for i in range(parts):
        rows = (values.where(F.col("part") == i) if parts > 1 else values).toArrow()
        kind, string, lang, value = (rows[c].to_numpy() for c in ("kind", "string", "lang", "value"))
        shared.append(values.sparkSession.sparkContext.broadcast(
            [Addends.of(string[kind == k].view(_U64), lang[kind == k], value[kind == k])
             for k in range(2 * (ORDER - 1))]))
    return shared


def likelihoods(packed: np.ndarray, owner: np.ndarray, rows: int,
                models: LanguageModels) -> np.ndarray:
    """Summed log probabilities of each text, per language."""
    sums = np.zeros((rows, len(models.languages)))
    if len(owner):
        distinct, at = np.unique(packed, return_inverse=True)
        for i, logs in enumerate(np.ascontiguousarray(models.log_probabilities(distinct).T)):
            sums[:, i] = np.bincount(owner, logs[at], rows)
    return sums


def predict(part: pa.RecordBatch, models: LanguageModels,
            sums: np.ndarray | None = None) -> list[np.ndarray]:
    """Language, score and acceptance of each text, from its summed log
    probabilities if they are known."""
    rows = part.num_rows
    packed, owner = strings(part)
    letters = np.bincount(owner[packed & _U64(0xFFFF) != 0], minlength=rows)
    if not models.languages:
        return [np.full(rows, UNKNOWN), np.zeros(rows), np.zeros(rows, bool)]
    if sums is None:
        sums = likelihoods(packed, owner, rows, models)
    n = np.maximum(np.bincount(owner, minlength=rows), 1)
    entropy = -sums / n[:, None]
    best = entropy.argmin(axis=1)
    lowest = entropy.min(axis=1)
    score = 1 / np.exp((lowest[:, None] - entropy)
                       * np.minimum(n, EVIDENCE)[:, None]).sum(axis=1)
    usual = models.usual[best] + TOLERANCE * models.spread[best] / np.sqrt(n)
    some = letters > 0
    names = np.where(some, np.array(models.languages)[best], UNKNOWN)
    return [names, np.where(some, score, 0.0), some & (lowest <= usual)]


def identified(docs: DataFrame, models: LanguageModels, text_column: str = "text") -> DataFrame:
    """`docs` with `lang_pred`, `score` (0 to 1: the share of the best
    language) and `accepted` (the text's cross-entropy is within what its
    language shows in training), from each whole text. Texts that are null
    or without a letter are `und`, with score 0."""
    ship_package(docs.sparkSession)
    made = "lang_pred string, score double, accepted boolean"
    if len(models.parts) <= 1:
        return batches.with_text_columns(docs, text_column, made,
                                         lambda part: predict(part, models))

    # a pass over the texts for each part, so that a worker holds only one
    rows = stored(docs.select(F.monotonically_increasing_id().alias("at"),
                              F.struct("*").alias("row")))
    text = F.col("row").getField(text_column).alias("text")
    sums = reduce(DataFrame.union, (_part_sums(rows.select("at", text), models, i)
                                    for i in range(len(models.parts))))
    sums = sums.groupBy("at").agg(F.array(*(
        F.sum(F.col("sums")[i]) for i in range(len(models.languages)))).alias("sums"))
    whole = models._replace(parts=[])
    scored = batches.with_text_columns(
        rows.join(sums, "at").select("row", "sums", text), "text", made,
        lambda part: predict(part, whole, np.array(part["row"].field("sums").to_pylist())))
    new = ["lang_pred", "score", "accepted"]
    return scored.select(*(F.col("row").getField(c).alias(c) for c in docs.columns
                           if c not in new), *new)


def _part_sums(texts: DataFrame, models: LanguageModels, i: int) -> DataFrame:
    """What part `i` adds to the texts' summed log probabilities. The first
    part also adds those of the single letters."""
    one = models._replace(parts=[models.parts[i]])
    if i:
        one = one._replace(logs=np.zeros_like(one.logs), unseen=np.zeros_like(one.unseen))
    return batches.with_text_columns(
        texts, "text", "sums array<double>",
        lambda part: [list(likelihoods(*strings(part), part.num_rows, one))]).select("at", "sums")
