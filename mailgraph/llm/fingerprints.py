"""Document fingerprints by one-permutation MinHash.

The distinct five-word shingles of a text are hashed once. The hash picks a
bin, and each bin keeps its smallest hash. An empty bin copies one that is
filled, found by a random walk that depends on the bin alone (optimal
densification), so that two texts agree in a bin with the probability of
their sets' similarity. Only the low bits of each bin are stored; the
agreement that they show by chance is subtracted.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches

BINS = 512
BITS = 4  # divides 8
SLICE_BYTES = 400_000  # text at a time; the arrays made of it are some 50 times as large
STEPS = 24  # of a walk that are taken for all texts together

_U64 = np.uint64


def _donor(bin_: np.ndarray, step: int) -> np.ndarray:
    """Where the walk of each bin is at a step. It is the same for all texts."""
    return (batches.mix(bin_.astype(_U64) + _U64(step * BINS)) % _U64(BINS)).astype(np.int64)


@functools.cache
def _arrivals() -> np.ndarray:
    """The step at which the walk of each bin (row) first comes to each bin."""
    bins, step = np.arange(BINS), 0
    first = np.zeros((BINS, BINS), np.int64)
    while not first.all():
        step += 1
        donor = _donor(bins, step)
        first[bins, donor] = np.where(first[bins, donor], first[bins, donor], step)
    return first


def bins_of(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, one row per set, empty bins filled.
    `hashes` holds the sets one after another; an empty set gives zeros."""
    empty = _U64(2 ** 64 - 1)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out = np.full((len(sizes), BINS), empty, _U64)
    np.minimum.at(out.reshape(-1), rows * BINS + (hashes >> _U64(55)).astype(np.int64) % BINS,
                  hashes & _U64((1 << 55) - 1))
    out[sizes == 0] = 0
    filled = out != empty
    row, bin_ = np.nonzero(~filled)
    for step in range(1, STEPS + 1):
        donor = _donor(bin_, step)
        hit = filled[row, donor]
        out[row[hit], bin_[hit]] = out[row[hit], donor[hit]]
        row, bin_ = row[~hit], bin_[~hit]
    # sets that fill few bins: the filled one that the rest of the walk meets first
    ones, starts = np.unique(row, return_index=True)
    for one, bins in zip(ones, np.split(bin_, starts[1:])):
        donors = np.flatnonzero(filled[one])
        out[one, bins] = out[one, donors[_arrivals()[np.ix_(bins, donors)].argmin(axis=1)]]
    return out


def _packed(part: pa.RecordBatch) -> list[list[str]]:
    hashes, sizes = batches.shingles(
        *batches.word_hashes(*batches.text_buffer(part.column("text"))))
    low = (batches.mix(bins_of(hashes, sizes).reshape(-1)) & _U64((1 << BITS) - 1)).astype(np.uint8)
    low = low.reshape(len(sizes), -1, 8 // BITS)
    data = np.zeros(low.shape[:2], np.uint8)
    for i in range(8 // BITS):
        data |= low[:, :, i] << (BITS * i)
    # texts without words have no bins; their fingerprint is empty
    return [[row.tobytes().hex() if n else "" for row, n in zip(data, sizes)]]


def with_fingerprint(docs: DataFrame, text_column: str = "text",
                     column: str = "fingerprint") -> DataFrame:
    """`docs` with the fingerprint of each whole text in `column`, as hex.
    Equal texts have equal fingerprints; null, empty and blank ones have ''."""
    ship_package(docs.sparkSession)
    return batches.with_text_columns(docs, text_column, f"{batches.quoted(column)} string", _packed,
                                     SLICE_BYTES)


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of the shingle sets behind two
    fingerprints. Two empty ones are alike, an empty one is like no other."""
    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        out = (left == right).to_numpy(float)
        full = np.flatnonzero((left.str.len() > 0) & (right.str.len() > 0))
        if len(full):
            x, y = (np.frombuffer(bytes.fromhex("".join(s.iloc[full])), np.uint8)
                    .reshape(len(full), -1) for s in (left, right))
            differ, same = x ^ y, 0
            for i in range(0, 8, BITS):
                same = same + (differ >> i & (1 << BITS) - 1 == 0).sum(axis=1)
            chance = 0.5 ** BITS
            out[full] = np.clip((same / BINS - chance) / (1 - chance), 0, 1)
        return pd.Series(out)

    return run(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))
