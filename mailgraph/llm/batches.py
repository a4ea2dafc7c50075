"""Vectorised text helpers for Arrow batches.

A batch's texts lie in one UTF-8 buffer with offsets, so words, shingles
and character statistics of thousands of documents are computed by a few
numpy passes over that buffer. Batches are cut into slices of bounded size
first; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 2_000_000
WORDS_PER_SHINGLE = 5

_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input
    bits (the SplitMix64 finaliser)."""
    x = x.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def slices(batch: pa.RecordBatch, column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about `max_bytes` of text."""
    _, offsets = text_buffer(batch.column(column))
    start, rows = 0, batch.num_rows
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), rows)
        yield batch.slice(start, end - start)
        start = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column as one array, and the rows' offsets in
    it. A null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]],
            offsets - offsets[0])


def _random_table(seed: int, size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=_U64) * _U64(0x9E3779B97F4A7C15)
               + _U64(seed))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_HASH = _random_table(17, 256)[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _KNOWN_POWERS.get(base, np.zeros(0, _U64))
    if len(known) < n:
        known = np.full(max(n, SLICE_BYTES // 4), base, _U64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 2 * SLICE_BYTES:  # those of one very long text are not kept
            _KNOWN_POWERS[base] = known
    return known[:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than ASCII white space, A-Z
    read as a-z), and for each row the index of its first word."""
    if not len(data):
        return np.zeros(0, _U64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # prefix sums of byte * base^position give every word's polynomial hash
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_HASH[data] * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(_BASE_INVERSE, len(data))[starts]
    words = mix((sums[stops] - sums[starts]) * shift
                + (stops - starts).astype(_U64))
    return words, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, first: np.ndarray,
             width: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `width`-word shingles, repeated ones too, and how many
    each row has. A row with fewer words has its whole word sequence as the
    only shingle; a row without words has none."""
    count = np.diff(first)
    runs = np.zeros(len(words), _U64)
    for i in range(min(width, len(words))):
        runs[:len(words) - i] = (runs[:len(words) - i] * _U64(0x2545F4914F6CDD1D)
                                 + words[i:])
    short = np.flatnonzero((count > 0) & (count < width))
    for a, n in zip(first[short].tolist(), count[short].tolist()):
        value = np.array([n], _U64)
        for word in words[a:a + n]:
            value = mix(value * _U64(0x2545F4914F6CDD1D) + word)
        runs[a] = value[0]
    sizes = np.where(count < width, np.minimum(count, 1), count - width + 1)
    skip = np.repeat(first[:-1] - np.cumsum(sizes) + sizes, sizes)
    return mix(runs[skip + np.arange(sizes.sum())]), sizes


def shingle_sets(words: np.ndarray, first: np.ndarray,
                 width: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles."""
    hashes, sizes = shingles(words, first, width)
    return [np.unique(x) for x in np.split(hashes, np.cumsum(sizes)[:-1])]


def quoted(name: str) -> str:
    """A column name as Spark's expressions read it, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def with_text_columns(df: DataFrame, text_column: str, made: str,
                      compute: Callable[[pa.RecordBatch], list],
                      slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """`df` with the columns `made` (a DDL list), which replace columns of
    the same names. `compute` gets slices of about `slice_bytes` with the
    column `text` and gives one array per new column."""
    new = T.StructType.fromDDL(made)
    row = F.struct(*(F.col(quoted(c)) for c in df.columns if c not in new.names),
                   F.lit(None).cast("boolean").alias("_"))
    rows = df.select(row.alias("row"), F.col(quoted(text_column)).cast("string").alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in slices(batch, "text", slice_bytes):
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *map(pa.array, compute(part))],
                    ["row", *(f"new{i}" for i in range(len(new)))])

    schema = T.StructType([rows.schema["row"], *(
        T.StructField(f"new{i}", f.dataType) for i, f in enumerate(new))])
    return rows.mapInArrow(run, schema).select("row.*", *(
        F.col(f"new{i}").alias(name) for i, name in enumerate(new.names))).drop("_")
