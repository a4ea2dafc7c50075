"""Text that repeats anywhere in a corpus, found over sorted suffixes.

Every string of `MIN_BYTES` bytes holds one anchor: the position whose next
`ANCHOR_BYTES` bytes hash lowest, leftmost first. Equal strings hold equal
anchors at equal places, so suffixes need to be compared only where their
anchors agree, and one anchor stands for about 35 suffixes.

1. Anchors with the whole text that their strings cover (their context) are
   shuffled by hash. A context seen earlier repeats as a whole.
2. Where different contexts share an anchor, a repeat begins or ends inside
   them. Those suffixes are sorted within the core they have in common.
   The common prefixes of neighbours give the interval tree of the sorted
   suffixes. It is walked level by level; at each level an interval splits by
   what stands to the left, so that each part holds all occurrences of one
   string of `MIN_BYTES` bytes, and all but the first are repeats.

Both steps drop repeats within a slice of documents before the shuffle, so
a passage that a third of all documents hold reaches a task only once per
slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.tables import stored

MIN_BYTES = 100
ANCHOR_BYTES = 32
# An anchor lies up to REACH bytes into its strings; strings are sorted in
# BINS groups of BIN neighbouring places of the anchor.
REACH = MIN_BYTES - ANCHOR_BYTES
BINS = 3
BIN = (REACH + 1) // BINS
EXTENSION = BIN - 1  # bytes by which two strings of a group differ in place

_U64 = np.uint64
_BYTE_HASH = batches._random_table(5, 256)
_ANCHORS = "anchor long, context long, id long, start long, back int, span int"
_FOUND = "id long, start long, stop long, anchor_at long"
_EDGES = ("core long, id long, left long, low int, high int, "
          "before binary, after binary")
_SPANS = "id long, start long, stop long"


class _Hashes:
    """Hashes of any substrings of one buffer, from prefix sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_BYTE_HASH[data] * batches._powers(batches._BASE, len(data)),
                  out=self.sums[1:])
        self.shift = batches._powers(batches._BASE_INVERSE, len(data))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.shift[start]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash in each window, leftmost first."""
    bits = _U64(max(1, int(len(hashes)).bit_length()))
    low = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=_U64)
    size = 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:len(low) - (width - size)], low[width - size:])
    return (low & ((_U64(1) << bits) - _U64(1))).astype(np.int64)


def _anchors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for part in batches.slices(batch, "text"):
            data, offsets = batches.text_buffer(part.column("text"))
            if len(data) < MIN_BYTES:
                continue
            hashes = _Hashes(data)
            at = np.arange(len(data) - ANCHOR_BYTES + 1)
            grams = batches.mix(hashes.of(at, at + ANCHOR_BYTES))
            anchor = _sliding_argmin(grams, REACH + 1)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
            start = np.flatnonzero(at[:len(anchor)] + MIN_BYTES <= offsets[row + 1])
            anchor, row = anchor[start], row[start]
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            last = start[np.append(first[1:], len(start)) - 1] if len(first) else first
            anchor, row, start = anchor[first], row[first], start[first]
            back, span = anchor - start, last - start
            context = batches.mix(hashes.of(start, last + MIN_BYTES)
                                  + (back * 256 + span).astype(_U64))
            key = grams[anchor].view(np.int64)
            ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[row]
            start = start - offsets[row]
            context = context.view(np.int64)
            # what repeats within this slice needs no further look: it goes
            # on under a key of its own, with a negative span
            order = np.lexsort((start, ids, context, key))
            again = np.zeros(len(order), bool)
            a, b = order[1:], order[:-1]
            again[a] = ((key[a] == key[b]) & (context[a] == context[b])
                        & ((ids[a] != ids[b]) | (start[a] != start[b])))
            key[again] = batches.mix((ids + start)[again].view(_U64)).view(np.int64)
            span[again] = -1 - span[again]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(context), pa.array(ids), pa.array(start),
                 pa.array(back.astype(np.int32)), pa.array(span.astype(np.int32))],
                ["anchor", "context", "id", "start", "back", "span"])


def _repeats(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From anchors sorted by (anchor, context, id, start): contexts seen
    earlier as found spans, and the first of each context that shares its
    anchor with another context as an open one (`anchor_at` is set)."""
    held = [np.zeros(0, np.int64)] * 6

    def output(cols, mask, is_open):
        _, _, ids, start, back, span = (c[mask] for c in cols)
        span = np.where(span < 0, -1 - span, span)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(start), pa.array(start + span + MIN_BYTES),
             pa.array(start + back, mask=np.full(len(ids), not is_open))],
            ["id", "start", "stop", "anchor_at"])

    for batch in rows:
        cols = [np.concatenate([h, c.to_numpy().astype(np.int64)])
                for h, c in zip(held, batch.columns)]
        key, context, ids, start, _, span = cols
        done = span < 0
        same = np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & (context[1:] == context[:-1])
        # rows that repeat the first occurrence itself are no repeats of it
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(key))))
        later = same & ((ids != ids[head]) | (start != start[head]))
        yield output(cols, done | later, False)
        cols = [c[~(done | same)] for c in cols]
        key = cols[0]
        last = key == key[-1] if len(key) else np.zeros(0, bool)
        held = [c[last] for c in cols]
        shared = np.zeros(len(key), bool)
        shared[1:] = key[1:] == key[:-1]
        shared[:-1] |= shared[1:]
        yield output(cols, shared & ~last, True)
    if len(held[0]) > 1:
        yield output(held, np.ones(len(held[0]), bool), True)


def _padded(data: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """The EXTENSION bytes from each position on, walking by `step`."""
    places = at[:, None] + step * np.arange(EXTENSION)
    return data[np.clip(places, 0, len(data) - 1)]


def _edges(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group the strings of each document's open contexts by BINS ranges of
    the anchor's place. The strings of a range all hold the same core; the
    string with `t` more bytes before the core has EXTENSION - t after it."""
    for batch in rows:
        for part in batches.slices(batch, "text"):
            data, offsets = batches.text_buffer(part.column("text"))
            contexts = part.column("contexts")
            row = np.repeat(np.arange(part.num_rows), contexts.value_lengths().to_numpy())
            start, stop, anchor = (contexts.flatten().field(i).to_numpy() + offsets[row]
                                   for i in range(3))
            ids = part.column("id").to_numpy()[row]
            hashes, found = _Hashes(data), []
            for near in range(0, REACH + 1, BIN):
                left, right = anchor - near, anchor - near - EXTENSION + MIN_BYTES
                high = np.minimum(left - start, EXTENSION)
                low = np.maximum(left - (stop - MIN_BYTES), 0)
                ok = low <= high
                left, right = left[ok], right[ok]
                core = batches.mix(hashes.of(left, right) + _U64(near)).view(np.int64)
                found.append((core, ids[ok], left - offsets[row[ok]], low[ok], high[ok],
                              _padded(data, left - 1, -1), _padded(data, right, 1)))
            strings = [np.concatenate(x) for x in zip(*found)]
            core, ids, left, low, high, before, after = strings
            repeated, valid = _scan(*strings)
            i, low, high = _runs(valid & ~repeated)
            yield _edge_rows(core[i], ids[i], left[i], low, high, before[i], after[i])
            i, low, high = _runs(repeated)
            yield _edge_rows(batches.mix(ids[i] + left[i]).view(np.int64), ids[i],
                             left[i] - high, np.full(len(i), -1), high - low + MIN_BYTES,
                             before[i], after[i])


def _edge_rows(core, ids, left, low, high, before, after) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(core), pa.array(ids), pa.array(left), pa.array(low.astype(np.int32)),
         pa.array(high.astype(np.int32)),
         *(pa.FixedSizeBinaryArray.from_buffers(
             pa.binary(EXTENSION), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]
         ).cast(pa.binary()) for x in (before, after))],
        ["core", "id", "left", "low", "high", "before", "after"])


def _prefixes(core: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by core and text: the order, and each row's common prefix
    with the row before it (-1 where the core is another)."""
    words = np.zeros((len(text), -(-EXTENSION // 8) * 8), np.uint8)
    words[:, :EXTENSION] = text
    order = np.lexsort((*words.view(">u8").astype(_U64).T[::-1], core))
    common = np.full(len(order), -1)
    a, b = order[1:], order[:-1]
    differ = np.ones((len(a), EXTENSION + 1), bool)
    differ[:, :-1] = text[a] != text[b]
    common[1:] = np.where(core[a] == core[b], differ.argmax(axis=1), -1)
    return order, common


def _scan(core, ids, left, low, high, before, after) -> tuple[np.ndarray, np.ndarray]:
    """Which strings (row, t) occur earlier, and which strings there are.

    At level t the suffixes whose common prefix reaches EXTENSION - t bytes
    past the core form an interval. Its members with equal t bytes to the
    left are all occurrences of one string."""
    n = len(core)
    levels = np.arange(EXTENSION + 1)
    valid = (low[:, None] <= levels) & (levels <= high[:, None])
    repeated = np.zeros_like(valid)
    if not n:
        return repeated, valid
    by_place = np.lexsort((left, ids))
    step = np.ones(n, np.int64)
    step[1:] = (np.diff(ids[by_place]) != 0) | (np.diff(left[by_place]) != 0)
    place = np.empty(n, np.int64)
    place[by_place] = np.cumsum(step)
    right_order, right_common = _prefixes(core, after)
    left_order, left_common = _prefixes(core, before)
    interval, side = np.empty(n, np.int64), np.empty(n, np.int64)
    for t in levels.tolist():
        interval[right_order] = np.cumsum(right_common < EXTENSION - t)
        side[left_order] = np.cumsum(left_common < t)
        i = np.flatnonzero(valid[:, t])
        key = interval[i] * (n + 1) + side[i]
        order = np.lexsort((place[i], key))
        key, i = key[order], i[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        repeated[i, t] = place[i] > place[i[first]]
    return repeated, valid


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked levels: row, lowest and highest level."""
    edge = np.zeros((len(marks), marks.shape[1] + 2), np.int8)
    edge[:, 1:-1] = marks
    edge = np.diff(edge, axis=1)
    row, low = np.nonzero(edge == 1)
    return row, low, np.nonzero(edge == -1)[1] - 1


def _resolve(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings, from edge rows sorted by core."""
    held: list[np.ndarray] = []

    def spans(ids, start, stop):
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(stop)],
                                          ["id", "start", "stop"])

    def scanned(cols):
        repeated, _ = _scan(*cols)
        i, low, high = _runs(repeated)
        left = cols[2][i]
        return spans(cols[1][i], left - high, left - low + MIN_BYTES)

    for batch in rows:
        cols = [c.to_numpy().astype(np.int64) for c in batch.columns[:5]]
        cols += [np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, EXTENSION)
                 for c in batch.columns[5:]]
        done = cols[3] < 0
        yield spans(cols[1][done], cols[2][done], (cols[2] + cols[4])[done])
        cols = [c[~done] for c in cols]
        if held:
            cols = [np.concatenate(x) for x in zip(held, cols)]
        last = cols[0] == cols[0][-1] if len(cols[0]) else np.zeros(0, bool)
        held = [c[last] for c in cols]
        yield scanned([c[~last] for c in cols])
    if held:
        yield scanned(held)


def repeated_spans(docs: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, start, stop) in UTF-8 bytes for text that occurs earlier: in a
    document with a smaller id, or further ahead in the same one. Every
    string of MIN_BYTES bytes inside a document counts; strings never reach
    over its end. Spans may overlap, and together cover exactly the bytes of
    all such strings."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    found = stored(
        texts.mapInArrow(_anchors, _ANCHORS).repartition("anchor")
        .sortWithinPartitions("anchor", "context", "id", "start")
        .mapInArrow(_repeats, _FOUND))
    contexts = (found.where("anchor_at IS NOT NULL").groupBy("id")
                .agg(F.collect_list(F.struct("start", "stop", "anchor_at")).alias("contexts")))
    edges = stored(
        texts.join(contexts, "id").mapInArrow(_edges, _EDGES).repartition("core")
        .sortWithinPartitions("core").mapInArrow(_resolve, _SPANS))
    return found.where("anchor_at IS NULL").drop("anchor_at").unionByName(edges)


def _cut(part: pa.RecordBatch) -> list[tuple]:
    out = []
    for text, spans in zip(part.column("text"), part.column("row").field("spans").to_pylist()):
        data = (text.as_py() or "").encode()
        kept, end, removed, runs = [], 0, 0, 0
        for start, stop in sorted((s["start"], min(s["stop"], len(data))) for s in spans or ()):
            if start > end or not runs:
                kept.append(data[end:start])
                runs += 1
                end = start
            removed += max(0, stop - end)
            end = max(end, stop)
        kept = b"".join([*kept, data[end:]])
        out.append((len(data), removed, runs, hashlib.sha256(kept).hexdigest(),
                    kept.decode(errors="ignore")))
    return list(zip(*out))


def without_repeats(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """`docs` with the columns `n_bytes`, `n_removed`, `n_spans` (runs of
    removed bytes), `kept_sha256` (of the bytes left) and `kept_text`, after
    removal of all text of `repeated_spans`. Columns of these names are
    replaced.

    A null text counts as empty. Where a cut splits a character, its bytes
    left over are missing from `kept_text`, not from the digest. Rows that
    repeat an id are read as copies of one document: a span found in one is
    removed from each.
    """
    spans = (repeated_spans(docs, id_column, text_column)
             .groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    keyed = docs.withColumn("spans of", F.col(batches.quoted(id_column)).cast("long"))
    spans = spans.withColumnRenamed("id", "spans of")
    return batches.with_text_columns(
        keyed.drop("spans").join(spans, "spans of", "left"), text_column,
        "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string",
        _cut).drop("spans of", "spans")
