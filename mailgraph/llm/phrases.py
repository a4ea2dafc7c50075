"""Collocations, counted in counting quotient filters.

1. Words are counted by language. Those frequent enough to be in a phrase get
   numbers; the texts become rows of such numbers, cut at all other words.
2. An n-gram packs its numbers into 64 or 128 bits, which an invertible
   permutation spreads evenly. The leading bits are the quotient, which its
   place in a sorted filter tells; only the remainder is written, with a
   counter. Nothing is lost, so filters of all parts of the corpus merge into
   exact counts, shard by shard of the quotient.
3. Phrases grow by a word at a time. An n-gram is only counted if both
   (n-1)-grams in it may be frequent: a bit map of fixed size knows all that are.
4. A phrase scores by its weakest cut in two, and one that nearly always
   stands in a longer one gives way to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.lexicons import looked_up, position, word_places
from mailgraph.llm.tables import stored

LEAST_COUNT = 30
LONGEST = 4  # words; an n-gram has 32 bits for each
COVERED_PERCENT = 80
TOP = 2000
PART_WORDS = 8_000_000  # numbered words held by a task at a time
SHARD_GRAMS = 2_000_000  # n-grams that a shard gets, and a filter holds
SIEVE_BITS = 27

_U64 = np.uint64
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2


def _words(part: pa.RecordBatch, langs: pa.Array):
    """The lower-cased bytes; per word its begin, end, row and a key made of
    its language and letters; and whether it begins a piece of text."""
    data, offsets = batches.text_buffer(part.column("text"))
    kind = _KIND[data]
    data = np.where(kind > 0, np.uint8(32), data)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends = word_places(data, offsets)
    hashes, first = batches.word_hashes(data, offsets)
    row = np.repeat(np.arange(part.num_rows), np.diff(first))
    names = langs.dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.sha256(n.encode()).digest()[:8], "little")
                      for n in names.dictionary.to_pylist()], _U64)
    salts = salts[np.asarray(names.indices)]
    breaks = np.cumsum(kind == 2)[starts] if len(starts) else starts
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (breaks[1:] != breaks[:-1]) | (row[1:] != row[:-1])
    return data, starts, ends, row, batches.mix(hashes + salts[row]), fresh


def _text_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Parts of a buffer as an array of strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(data[at].tobytes()))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts. A row without a word counts all of a language."""
    for batch in rows:
        for part in batches.slices(batch, "text"):
            langs = part.column("lang")
            data, starts, ends, row, keys, _ = _words(part, langs)
            keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(row[at])), _text_of(data, starts[at], ends[at]),
                 pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "word", "key", "n"])
            every = np.bincount(row, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [langs, pa.nulls(len(every), pa.string()), pa.nulls(len(every), pa.int64()),
                 pa.array(every)], ["lang", "word", "key", "n"])


_FOUND = np.dtype([("word", "<i8"), ("number", "<i8")])


def _find(part: pa.RecordBatch, keys: np.ndarray, numbers: np.ndarray) -> list[bytes]:
    *_, row, wanted, _ = _words(part, part.column("row").field("lang"))
    at, known = position(keys, wanted)
    word = np.flatnonzero(known)
    found = np.zeros(len(word), _FOUND)
    found["word"], found["number"] = word - np.searchsorted(row, row[word]), numbers[at[word]]
    ends = np.searchsorted(row[word], np.arange(part.num_rows + 1))
    return [found[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _number(part: pa.RecordBatch, found: list[bytes]) -> list:
    """Each text as numbers of 32 bits: a 0 in front, between pieces and for
    other words."""
    *_, row, _, fresh = _words(part, part.column("row").field("lang"))
    every = np.frombuffer(b"".join(found), _FOUND)
    first = np.searchsorted(row, np.arange(part.num_rows + 1))
    owner = np.repeat(np.arange(part.num_rows), [len(f) // _FOUND.itemsize for f in found])
    numbers = np.zeros(len(row), np.uint32)
    numbers[first[owner] + every["word"]] = every["number"]
    # a 0 before each piece, and no runs of zeros within a text
    place = np.arange(len(row)) + np.cumsum(fresh)
    out = np.zeros(len(row) + int(fresh.sum()), np.uint32)
    out[place] = numbers
    kept = out > 0
    kept[1:] |= out[:-1] > 0
    kept[(place - 1)[np.flatnonzero(np.diff(row, prepend=-1))]] = True
    sizes = np.concatenate([[0], np.cumsum(kept)])
    ends = np.concatenate([place - fresh, [len(out)]])[first]
    out = out[kept]
    return [pa.array([out[a:b].tobytes() for a, b in zip(sizes[ends[:-1]], sizes[ends[1:]])], pa.binary())]


# --- quotient filters ---------------------------------------------------------

def permuted(grams: np.ndarray) -> np.ndarray:
    """Packed n-grams (rows of one or two 64-bit numbers), spread evenly."""
    out = grams.copy()
    for i in reversed(range(grams.shape[1])):
        if i + 1 < grams.shape[1]:
            out[:, i] ^= out[:, i + 1]
        out[:, i] = batches.mix(out[:, i])
    return out


def _unmixed(x: np.ndarray) -> np.ndarray:
    """The inverse of `batches.mix`."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        x = x ^ (x >> _U64(shift)) ^ (x >> _U64(2 * shift))
        x = x * _U64(pow(factor, -1, 1 << 64))
    return x


def restored(grams: np.ndarray) -> np.ndarray:
    """The inverse of `permuted`."""
    out = grams.copy()
    for i in range(grams.shape[1]):
        out[:, i] = _unmixed(out[:, i])
        if i + 1 < grams.shape[1]:
            out[:, i] ^= grams[:, i + 1]
    return out


def merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams with their summed counts."""
    if not len(grams):
        return grams, counts
    order = np.argsort(grams[:, 0]) if grams.shape[1] == 1 else np.lexsort(grams.T[::-1])
    grams = grams[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]).any(axis=1)])
    return grams[new], np.add.reduceat(counts[order], np.flatnonzero(new))


def pack_filter(grams: np.ndarray, counts: np.ndarray, known_bits: int) -> tuple[int, bytes, bytes, bytes]:
    """A filter of sorted, permuted n-grams that agree in their first
    `known_bits`: the quotient's bits, how many n-grams each quotient has,
    the remainders in whole bytes, and the counters."""
    most = len(grams).bit_length() - 1
    bits = (64 - known_bits) % 8  # so that remainders fill their bytes
    bits = bits + (most - bits) // 8 * 8 if bits <= most else 0
    left = 64 - known_bits - bits
    quotients = (grams[:, 0] >> _U64(left)) & _U64((1 << bits) - 1)
    runs = np.bincount(quotients.astype(np.int64), minlength=1 << bits).astype("<u2")
    remainders = (grams[:, 0] & _U64((1 << left) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    rest = grams[:, 1:].astype("<u8").tobytes()
    return bits, runs.tobytes(), remainders[:, :-(-left // 8)].tobytes() + rest, counts.astype("<u4").tobytes()


def unpack_filter(prefix: int, known_bits: int, width: int, bits: int, runs: bytes, remainders: bytes,
                  counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams (rows of `width` numbers) and counts of a packed filter."""
    counts = np.frombuffer(counts, "<u4").astype(np.int64)
    left, n = 64 - known_bits - bits, len(counts)
    size = -(-left // 8)
    first = np.zeros((n, 8), np.uint8)
    first[:, :size] = np.frombuffer(remainders, np.uint8, n * size).reshape(n, size)
    quotients = np.repeat(np.arange(1 << bits, dtype=_U64), np.frombuffer(runs, "<u2"))
    grams = np.empty((n, width), _U64)
    grams[:, 0] = first.view("<u8")[:, 0] | quotients << _U64(left)
    if known_bits:
        grams[:, 0] |= _U64(prefix) << _U64(64 - known_bits)
    grams[:, 1:] = np.frombuffer(remainders, "<u8", n * (width - 1), n * size).reshape(n, width - 1)
    return grams, counts


def _grams(numbers: np.ndarray, n: int, sieve: np.ndarray | None) -> np.ndarray:
    """All packed n-grams without a 0 whose (n-1)-grams pass the sieve."""
    at = np.flatnonzero(numbers > 0)
    at = at[at <= len(numbers) - n]
    for i in range(1, n):
        at = at[numbers[at + i] > 0]
    if sieve is not None:
        at = at[_passes(sieve, _packed(numbers, at, n - 1))]
        at = at[_passes(sieve, _packed(numbers, at + 1, n - 1))]
    return _packed(numbers, at, n)


def _packed(numbers: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros((len(at), (n + 1) // 2), _U64)
    for i in range(n):
        out[:, i // 2] |= numbers[at + i].astype(_U64) << _U64(0 if i % 2 else 32)
    return permuted(out)


def _bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = grams[:, 0] >> _U64(64 - SIEVE_BITS)
    return (place >> _U64(6)).astype(np.int64), _U64(1) << (place & _U64(63))


def _passes(sieve: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot, bit = _bits(grams)
    return (sieve[slot] & bit) > 0


def _filters(n: int, known_bits: int, sieve):
    """Filters of a task's n-grams, one for each shard."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(held)
        grams, counts = merged(grams, np.ones(len(grams), np.int64))
        shards = (grams[:, 0] >> _U64(64 - known_bits)).astype(np.int64) if known_bits else np.zeros(len(grams), int)
        cuts = np.flatnonzero(np.diff(shards, prepend=-1))
        rows = [(int(shards[a]), *pack_filter(grams[a:b], counts[a:b], known_bits))
                for a, b in zip(cuts, [*cuts[1:], len(grams)])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.binary()] * 3))],
            ["shard", "bits", "runs", "remainders", "counts"])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bitmap = [], 0, sieve and sieve.value
        for batch in rows:
            numbers = np.frombuffer(b"".join(x.as_py() for x in batch["numbers"]), np.uint32)
            for at in range(0, len(numbers), SHARD_GRAMS):
                found = _grams(numbers[at:at + SHARD_GRAMS + n - 1], n, bitmap)
                if len(found):
                    held.append(found)
                    size += len(found)
                if size >= SHARD_GRAMS:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)
    return run


def _merge(n: int, known_bits: int, least: int):
    """The frequent n-grams of each shard, from all of its filters."""
    width = (n + 1) // 2

    def frequent(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        grams, counts = merged(grams, counts)
        kept = counts >= least
        slot, bit = _bits(grams[kept])
        words = restored(grams[kept])
        numbers = np.stack([words >> _U64(32), words & _U64(0xFFFFFFFF)], axis=2).reshape(len(words), 2 * width)[:, :n]
        lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * n,
                                         numbers.astype(np.int64).reshape(-1))
        return pa.RecordBatch.from_arrays(
            [lists, pa.array(counts[kept]), pa.array(slot), pa.array(bit.view(np.int64))],
            ["phrase", "f", "slot", "bit"])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, size = None, [], 0
        for batch in rows:
            for prefix, *packed in zip(*(batch[i].to_pylist() for i in range(5))):
                if prefix != shard and held:
                    yield frequent(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
                shard = prefix
                held.append(unpack_filter(prefix, known_bits, width, *packed))
                size += len(held[-1][1])
                if size > 4 * SHARD_GRAMS:
                    held = [merged(*map(np.concatenate, zip(*held)))]
                    size = 0
        if held:
            yield frequent(*map(np.concatenate, zip(*held)))
    return run


def _sieve(grams: DataFrame):
    """A bit map with the bits of all `grams`, of 2 ** SIEVE_BITS bits however
    many there are."""
    found = grams.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    sieve = np.zeros(1 << SIEVE_BITS - 6, _U64)
    sieve[found["slot"].to_numpy()] = found["bits"].to_numpy().view(_U64)
    return grams.sparkSession.sparkContext.broadcast(sieve)


# --- phrases ------------------------------------------------------------------

def _numbered(words: DataFrame) -> DataFrame:
    """`words` with a `number` from 1 without gaps."""
    words = stored(words.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of a table
    starts = (words.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
              .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    return stored(words.withColumn("part", part).join(starts, "part").select(
        "lang", "word", "key", "n", (F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .alias("number")))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                  part_words: int = PART_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Of `docs` (text, lang): all phrases of up to `longest` words that occur
    `least` times (`phrase`, a list of word numbers, and `f`), the numbered
    words, and the number `n` of all words per language."""
    counts = stored(docs.mapInArrow(_count_words, "lang string, word string, key long, n long")
                    .groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
                    .where((F.col("n") >= least) | F.col("word").isNull()))
    totals = counts.where("word IS NULL").select("lang", "n")
    words = _numbered(counts.where("word IS NOT NULL"))
    parts = max(1, -(-words.count() // part_words))
    entries = words.select("key", F.col("number").alias("value"), F.pmod("key", F.lit(parts)).alias("part"))
    texts = stored(looked_up(docs, "text", entries, parts, _find, "numbers binary", _number)
                   .select("numbers").where("length(numbers) > 8"))
    size = texts.agg(F.sum(F.length("numbers") / 4)).first()[0] or 0
    known_bits = max(0, int(np.ceil(np.log2(max(1.0, size / SHARD_GRAMS)))))
    found = words.select(F.array("number").alias("phrase"), F.col("n").alias("f"))
    sieve = None
    for n in range(2, longest + 1):
        filters = texts.mapInArrow(_filters(n, known_bits, sieve),
                                   "shard long, bits int, runs binary, remainders binary, counts binary")
        grams = stored(filters.repartition(1 << known_bits, "shard").sortWithinPartitions("shard").mapInArrow(
            _merge(n, known_bits, least), "phrase array<long>, f long, slot long, bit long"))
        found = found.unionByName(grams.select("phrase", "f"))
        sieve = _sieve(grams)
    return stored(found), words, totals


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                 least: int = LEAST_COUNT, longest: int = LONGEST, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP, part_words: int = PART_WORDS) -> DataFrame:
    """The `top` phrases of two to `longest` words of each language: lang,
    rank, phrase, a (its count), l and r (the counts of its parts at the
    weakest cut), n (all words of the language) and score.

    Words are runs of bytes other than space and tab, A-Z read as a-z, in
    pieces of text between the marks . , ; : ! ? and line ends. The score is
    2,000,000 a / (l + r), rounded down, at the cut where that is smallest. A
    phrase goes if one longer phrase around it has `covered_percent` percent
    of its count. Null texts count as empty, a null language as `und`; every
    row counts, repeated ones too.
    """
    ship_package(docs.sparkSession)
    quoted = batches.quoted
    texts = docs.select(F.coalesce(F.col(quoted(text_column)), F.lit("")).alias("text"),
                        F.coalesce(F.col(quoted(lang_column)), F.lit("und")).alias("lang"))
    counts, words, totals = phrase_counts(texts, least, longest, part_words)
    phrases = counts.where(F.size("phrase") > 1).withColumnRenamed("f", "a")

    size = F.size("phrase")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("phrase", i, k))))
    around = (phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "a")
              .groupBy("phrase").agg(F.max("a").alias("longer")))
    phrases = (phrases.join(around, "phrase", "left")
               .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
               .drop("longer"))

    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"first": F.slice("phrase", F.lit(1), F.col("k")),
                          "rest": F.slice("phrase", F.col("k") + 1, size)}))
    cuts = (cuts.join(counts.select(F.col("phrase").alias("first"), F.col("f").alias("l")), "first")
            .join(counts.select(F.col("phrase").alias("rest"), F.col("f").alias("r")), "rest"))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    weakest = (cuts.withColumn("score", score).groupBy("phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    named = (weakest.select("*", F.posexplode("phrase").alias("at", "number"))
             .join(words.select("number", "word", "lang"), "number").groupBy("phrase", "a", "cut", "lang")
             .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
