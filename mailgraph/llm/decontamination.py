"""Benchmark items that occur in documents, also with small edits.

Texts are compared as lower-case letters and digits with single gaps. An
edit destroys at most q of the character strings of length q (q-grams) that
two texts share, so a passage within k edits of an item of m characters
shares at least m - q + 1 - k q of them, all on diagonals (place in the
document less place in the item) at most k apart. Shared q-grams are counted
in overlapping bands of diagonals. Bands that reach the count are verified
by an alignment limited to the band. Short items use shorter q-grams, so that
at least one is always left to share.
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

# Length of the q-grams; short items have shorter ones.
Q = 12
# Edits allowed per 100 characters of an item; (100 - Q * EDITS) must stay
# well above 0 for the count to filter.
EDITS = 6
# Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 8_000_000

_U64 = np.uint64
_FILTER_BITS = 22
_FOLD = np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalnum() else 32
                     for i in range(0x110000)), np.uint32, 0x110000)


class Grams(NamedTuple):
    """The q-grams of the items that share a length q, sorted by hash. A
    q-gram that an item repeats at short distances is one entry with its
    first and last place there."""

    q: int
    hashes: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seen: np.ndarray


class Items(NamedTuple):
    """Folded benchmark items."""

    ids: np.ndarray
    codes: list[np.ndarray]
    grams: list[Grams]


def folded(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of all texts in lower case with single gaps, the
    text each belongs to, and its place there."""
    sizes = np.array([len(t or "") + 1 for t in texts], np.int64)
    raw = np.frombuffer("\n".join([*(t or "" for t in texts), ""])
                        .encode("utf-32-le", "replace"), np.uint32)
    codes = _FOLD[raw]
    keep = codes != 32
    keep[1:] |= codes[:-1] != 32
    keep = np.flatnonzero(keep)
    owner = np.repeat(np.arange(len(sizes)), sizes)[keep]
    return codes[keep], owner, keep - (np.cumsum(sizes) - sizes)[owner]


def _hashes(codes: np.ndarray, q: int) -> np.ndarray:
    out = np.zeros(max(0, len(codes) - q + 1), _U64)
    for i in range(q):
        out = out * _U64(0x2545F4914F6CDD1D) + codes[i:i + len(out)]
    return batches.mix(out)


def _grams(codes: list[np.ndarray], members: np.ndarray, q: int) -> Grams:
    grams = [_hashes(codes[i], q) for i in members]
    sizes = [len(g) for g in grams]
    hashes, owner = np.concatenate(grams), np.repeat(members, sizes)
    place = np.concatenate([np.arange(n) for n in sizes])
    order = np.lexsort((place, owner, hashes))
    hashes, owner, place = hashes[order], owner[order], place[order]
    # places at most a band apart reach every band between the first and last
    reach = np.array([budget(len(c)) + 1 for c in codes])[owner]
    new = np.ones(len(hashes), bool)
    new[1:] = ((hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
               | (place[1:] - place[:-1] > reach[1:]))
    first = np.flatnonzero(new)
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[hashes >> _U64(64 - _FILTER_BITS)] = True
    return Grams(q, hashes[first], owner[first], place[first],
                 place[np.append(first[1:], len(hashes)) - 1], seen)


def gram_length(length: int) -> int:
    """The longest q-grams, up to Q, of which an item of this many characters
    keeps at least one through all edits of its budget."""
    return min(Q, length // (budget(length) + 1))


def index(ids: list[int], texts: list[str | None]) -> Items:
    """Index items. Those without a letter or digit cannot be found."""
    codes = [folded([t])[0] for t in texts]
    codes = [c[:-1] if len(c) and c[-1] == 32 else c for c in codes]
    lengths = np.array([gram_length(len(c)) for c in codes], np.int64)
    return Items(np.array(ids), codes, [_grams(codes, np.flatnonzero(lengths == q), int(q))
                                        for q in np.unique(lengths[lengths > 0])])


def budget(length: int) -> int:
    """Edits allowed for an item of this many characters."""
    return length * EDITS // 100


def distance(item: np.ndarray, text: np.ndarray, limit: int) -> tuple[int, int, int]:
    """Fewest edits between `item` and any part of `text`, with the part's
    start and end. Only diagonals within the text's surplus are followed."""
    width = len(text) - len(item) + 2 * limit + 1
    big = len(item) + len(text)
    columns = np.arange(width) - limit  # text place less item place
    cost = np.where((columns >= 0) & (columns <= len(text)), 0, big)
    start = columns.copy()
    step = np.arange(width)
    for i, code in enumerate(item):
        at = columns + i
        inside = (at >= 0) & (at < len(text))
        other = np.ones(width, np.int64)
        other[inside] = text[at[inside]] != code
        replace = np.where(inside, cost + other, big)
        delete, origin = np.append(cost[1:], big) + 1, np.append(start[1:], 0)
        take = delete < replace
        cost, start = np.where(take, delete, replace), np.where(take, origin, start)
        # insertions: the cheapest cell to the left plus the way from there
        lead = np.minimum.accumulate((cost - step) * width + step)
        best = lead // width + step
        take = best < cost
        cost, start = np.where(take, best, cost), np.where(take, start[lead % width], start)
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), int(end - limit + len(item))


def _bands(codes: np.ndarray, owner: np.ndarray, items: Items,
           grams: Grams) -> tuple[np.ndarray, np.ndarray]:
    """The bands that share enough q-grams with an item: (row, item, band),
    and a diagonal of each. Bands are 2k + 2 diagonals wide and start every
    k + 1, so that any k + 1 neighbouring diagonals lie in one of them."""
    hashes = _hashes(codes, grams.q)
    at = np.flatnonzero(grams.seen[hashes >> _U64(64 - _FILTER_BITS)])
    at = at[owner[at] == owner[at + grams.q - 1]]
    low = np.searchsorted(grams.hashes, hashes[at], "left")
    at, entry = _spread(at, low, np.searchsorted(grams.hashes, hashes[at], "right"))
    length = np.array([len(c) for c in items.codes], np.int64)
    edits = length * EDITS // 100
    span = edits[grams.owner[entry]] + 1
    lowest = (at - grams.last[entry]) // span - 1
    which, band = _spread(np.arange(len(at)), lowest, (at - grams.first[entry]) // span + 1)
    at, entry = at[which], entry[which]
    key = np.stack([owner[at], grams.owner[entry], band], axis=1)
    order = np.lexsort((at, key[:, 2], key[:, 1], key[:, 0]))
    key, at, entry = key[order], at[order], entry[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    if not len(first):
        return key, at
    # a place counts once, however often its q-gram is in the item
    once = new.copy()
    once[1:] |= at[1:] != at[:-1]
    shared = np.add.reduceat(once.astype(np.int64), first)
    size = length[key[first, 1]]
    first = first[shared >= size - grams.q + 1 - edits[key[first, 1]] * grams.q]
    return key[first], at[first] - grams.first[entry[first]]


def _spread(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once for every number from its `low` to below its `high`."""
    counts = high - low
    steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(values, counts), np.repeat(low, counts) + steps


def matches(part: pa.RecordBatch, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, stop, edits) of each item found in each text."""
    codes, owner, place = folded(part.column("text").to_pylist())
    heads = np.searchsorted(owner, np.arange(part.num_rows + 1)).tolist()
    best: dict[tuple[int, int], tuple] = {}
    for grams in items.grams:
        keys, diagonals = _bands(codes, owner, items, grams)
        for (row, k, band), whole in zip(keys.tolist(), diagonals.tolist()):
            known = best.get((row, k))
            if known and known[0] == 0:
                continue
            item = items.codes[k]
            limit = budget(len(item))
            start = band * (limit + 1)
            left = max(heads[row], start - limit)
            right = min(heads[row + 1], start + 2 * (limit + 1) + len(item) + limit)
            if right - left < len(item) - limit:
                continue
            if left <= whole <= right - len(item) and np.array_equal(
                    codes[whole:whole + len(item)], item):
                cost, a, b = 0, whole - left, whole - left + len(item)
            else:
                cost, a, b = distance(item, codes[left:right], limit)
            if cost <= limit and (known is None or cost < known[0]):
                a, b = max(a, 0) + left, min(b, right - left) + left
                best[row, k] = (cost, int(place[a]), int(place[max(a, b - 1)]) + 1)
    return [(row, k, a, b, cost) for (row, k), (cost, a, b) in best.items()]


def leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", item_column: str = "item_id",
          item_text_column: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it: the ids, `start`
    and `stop` (characters) of the best match, and its `edits`.

    An item counts as found within EDITS edits per 100 characters of its
    folded text. The items go to all tasks, at most `pass_chars` characters
    (or one longer item) at a time; a larger benchmark takes more passes over
    the documents. Items of any length are looked for, also inside words; those
    of fewer than 17 characters allow no edit. Null texts match nothing, nor do
    items without a letter or digit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(batches.quoted(id_column)).cast("long").alias("id"),
                        F.col(batches.quoted(text_column)).alias("text"))
    schema = f"{id_column} long, {item_column} long, start long, stop long, edits long"
    out = None
    for items in _passes(benchmark.select(
            F.col(batches.quoted(item_column)).cast("long").alias("id"),
            F.col(batches.quoted(item_text_column)).alias("text")), pass_chars):
        shared = spark.sparkContext.broadcast(items)

        def run(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for part in batches.slices(batch, "text"):
                    found = matches(part, shared.value)
                    ids = part.column("id").to_pylist()
                    rows_out = [(ids[r], int(shared.value.ids[k]), *rest) for r, k, *rest in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x[i] for x in rows_out], pa.int64()) for i in range(5)],
                        [id_column, item_column, "start", "stop", "edits"])

        hits = texts.mapInArrow(run, schema)
        out = hits if out is None else out.unionByName(hits)
    return out if out is not None else spark.createDataFrame([], schema)


def _passes(benchmark: DataFrame, pass_chars: int) -> Iterator[Items]:
    """The benchmark in parts of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("id IS NOT NULL AND text IS NOT NULL").orderBy("id", "text").toLocalIterator():
        if texts and size + len(row["text"]) > pass_chars:
            yield index(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
    if texts:
        yield index(ids, texts)
