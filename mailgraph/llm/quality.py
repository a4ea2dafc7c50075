"""Document quality by Bradley-Terry pairwise ranking.

A preference pair sets a document labelled good against one labelled bad.
The model gives each document the score w . x of its features x, and the
probability that the good one wins is the logistic function of the score
difference. w minimises the logistic loss over all pairs of labelled documents.
The cut between good and bad is a quantile of the scores: the share of bad labels.

What a pair adds depends on its two scores alone. So the pairs are never listed:
a document is set against the counted scores of all documents of the other label,
and a step of the fit reads each labelled document twice.

Features are shares of adjacent character classes, distinct words and word
lengths. They hold no words, so one model serves all languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.tables import stored

RIDGE = 1e-3
# Most Newton steps, and the change of a weight at which they end.
STEPS = 20
SETTLED = 1e-6
# Width of the classes in which scores are counted, and groups of classes that
# share a curvature.
WIDTH = 1 / 32
GROUPS = 32
CUT = 0.3

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
            b" \t", b"\n\r", b".", b",;:", b"!?", b"'\"-", b"()[]{}", b"<>/\\|_=+~^`", b"#$%&*@"]
_CLASS = np.zeros(256, np.int64)  # control characters
for _i, _bytes in enumerate(_CLASSES):
    _CLASS[list(_bytes)] = _i + 1
_CLASS[128:] = 1  # parts of non-ASCII characters count as letters
_N = len(_CLASSES) + 1


class Ranking(NamedTuple):
    """Feature weights, the score at the cut, and the scores' scale."""

    weights: np.ndarray
    cut: float
    scale: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, `CUT` at the cut between bad and good."""
        z = (features @ self.weights - self.cut) / self.scale + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def features(part: pa.RecordBatch) -> np.ndarray:
    """One row of features per text."""
    data, offsets = batches.text_buffer(part.column("text"))
    rows = part.num_rows
    out = np.zeros((rows, _N * _N + 3))
    if not len(data):
        return out
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    kind = _CLASS[data]
    inner = owner[1:] == owner[:-1]
    pairs = (owner[1:] * _N * _N + kind[:-1] * _N + kind[1:])[inner]
    counts = np.bincount(pairs, minlength=rows * _N * _N).reshape(rows, -1)
    out[:, :-3] = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, first = batches.word_hashes(data, offsets)
    n = np.diff(first)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    out[:, -3] = distinct / np.maximum(n, 1)
    out[:, -2] = np.log1p(n) / 10
    out[:, -1] = np.log1p(np.diff(offsets) / np.maximum(n, 1)) / 5
    return out


class Spread(NamedTuple):
    """Scores counted in classes of one width, in ascending order: each class's
    number, its bad and good documents, and its lowest and highest score."""

    at: np.ndarray
    counts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Labels and features of stored rows."""
    x = np.frombuffer(b"".join(batch.column("x").to_pylist()), np.float32)
    return batch.column("label").to_numpy(), x.reshape(-1, _N * _N + 3).astype(float)


def _spread(rows: DataFrame, weights: np.ndarray, width: float = WIDTH, start: float = 0.0,
            end: float = np.inf) -> Spread:
    """Count the scores of `rows`, from `start` to `end` if that is given."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            label, x = _unpacked(batch)
            score = x @ weights
            if end < np.inf:
                inside = (score >= start - 1e-12) & (score <= end + 1e-12)
                label, score = label[inside], score[inside]
            order = np.lexsort((score, label))
            label, score = label[order], score[order]
            at = np.floor((score - start) / width).astype(np.int64)
            first = np.flatnonzero(np.diff(at, prepend=at[:1] - 1) | np.diff(label, prepend=label[:1]))
            last = np.append(first[1:], len(at)) - 1 if len(first) else first
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (label[first], at[first], last - first + 1, score[first], score[last])],
                ["label", "at", "n", "low", "high"])

    found = (rows.mapInArrow(count, "label int, at long, n long, low double, high double").groupBy("at")
             .agg(F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)),
                  F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)), F.min("low"), F.max("high"))
             .orderBy("at").collect())
    at, bad, good, low, high = (np.array(v) for v in zip(*found))
    return Spread(at, np.array([bad, good]), low, high)


def _summed(rows: DataFrame, compute: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of compute(labels, features) over all rows."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in parts:
            if batch.num_rows:
                part = compute(*_unpacked(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    return rows.mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r[0])).treeReduce(np.add)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _newton_step(rows: DataFrame, weights: np.ndarray, shares: np.ndarray, start: int,
                 n: np.ndarray) -> np.ndarray:
    """The next change of the weights. `shares` has, per label, the share of its
    documents in each class of scores from class `start` on."""
    size, width = shares.shape[1], len(weights)
    apart = np.arange(1 - size, size) * WIDTH
    # per class: how far its bad documents win over good ones, its good ones lose to bad
    pull = np.array([-np.convolve(shares[1], _logistic(apart))[size - 1:2 * size - 1] / n[0],
                     np.convolve(shares[0], _logistic(-apart))[size - 1:2 * size - 1] / n[1]])
    per_group = -(-size // GROUPS)
    grouped = np.add.reduceat(shares, np.arange(0, size, per_group), axis=1)
    middle = np.arange(grouped.shape[1]) * per_group * WIDTH
    win = _logistic(middle[:, None] - middle)
    bend = win * (1 - win)
    weight = np.array([bend @ grouped[1] / n[0], bend @ grouped[0] / n[1]])
    groups = len(middle)

    def sums(label: np.ndarray, x: np.ndarray) -> np.ndarray:
        at = np.clip(np.floor(x @ weights / WIDTH).astype(np.int64) - start, 0, size - 1)
        group = at // per_group
        member = np.zeros((2 * groups, len(x)))
        member[label * groups + group, np.arange(len(x))] = 1
        return np.concatenate([pull[label, at] @ x, ((x * weight[label, group][:, None]).T @ x).ravel(),
                               (member @ x).ravel()])

    slope, square, members = np.split(_summed(rows, sums), [width, width + width * width])
    bad, good = members.reshape(2, groups, width) / n[:, None, None]
    across = good.T @ bend @ bad
    curve = square.reshape(width, width) - across - across.T + RIDGE * np.eye(width)
    return np.linalg.solve(curve, slope - RIDGE * weights)


def fit(rows: DataFrame, bad_share: float) -> Ranking:
    """Fit on the `label` and packed features `x` of all labelled documents.
    Without either label there are no preferences, and every document scores
    above the cut."""
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights = np.zeros(_N * _N + 3)
    if len(n) < 2:
        return Ranking(weights, -1.0, 1.0)
    n = np.array([n[0], n[1]])
    step, least = weights, np.inf
    for _ in range(STEPS):
        spread = _spread(rows, weights + step)
        shares = np.zeros((2, spread.at[-1] - spread.at[0] + 1))
        shares[:, spread.at - spread.at[0]] = spread.counts / n[:, None]
        gaps = np.convolve(shares[0], shares[1][::-1])  # of all pairs, bad less good
        apart = np.arange(1 - shares.shape[1], shares.shape[1]) * WIDTH
        loss = gaps @ np.logaddexp(0, apart) + RIDGE / 2 * np.sum((weights + step) ** 2)
        if loss > least + 1e-3:  # too far
            step = step / 2
            continue
        weights, least = weights + step, loss
        step = _newton_step(rows, weights, shares, int(spread.at[0]), n)
        if np.abs(step).max() < SETTLED:
            break
    weights = np.round(weights, 6)  # whatever order the tasks' sums were added in
    return Ranking(weights, *_cut_and_scale(rows, weights, bad_share, n))


def _cut_and_scale(rows: DataFrame, weights: np.ndarray, bad_share: float,
                   n: np.ndarray) -> tuple[float, float]:
    """The score between the share of bad labels and the rest, and the scores' scale."""
    each = np.array([bad_share, 1 - bad_share]) / n
    wanted = bad_share * (1 - 1e-9)
    spread = _spread(rows, weights)
    total = spread.counts.sum(axis=0)
    middle = (spread.low + spread.high) / 2
    scale = np.sqrt(np.cov(middle, fweights=total, ddof=0)) / 4
    below, after = 0.0, None
    while True:
        mass = below + np.cumsum(each @ spread.counts)
        at = min(int(np.searchsorted(mass, wanted)), len(mass) - 1)
        low, high = spread.low[at], spread.high[at]
        after = spread.low[at + 1] if at + 1 < len(mass) else after
        if high - low < 1e-9:
            break
        below = mass[at - 1] if at else below
        spread = _spread(rows, weights, (high - low) / 1000, low, high)
    more = mass[at] - wanted > each.min()  # documents of the same score
    return float(high if more or after is None else (high + after) / 2), float(scale or 1.0)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality") -> Ranking:
    """Learn from all `labels` (id, 1 good or 0 bad; others are ignored)."""
    ship_package(docs.sparkSession)
    labels = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .where("label IN (0, 1)"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def vectors(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part in batches.slices(batch, "text"):
                x = features(part).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([v.tobytes() for v in x], pa.binary())], ["id", "x"])

    # features are smaller than texts, so these are what meets the labels
    made = texts.mapInArrow(vectors, T.StructType([texts.schema["id"], T.StructField("x", T.BinaryType())]))
    rows = stored(made.join(labels, "id").select("label", "x"))
    return fit(rows, counts.get(0, 0) / max(1, sum(counts.values())))


def scored(docs: DataFrame, ranking: Ranking, text_column: str = "text",
           column: str = "score") -> DataFrame:
    """`docs` with the score of each whole text in `column` (replaced if it
    is there). A null text scores as an empty one."""
    ship_package(docs.sparkSession)
    return batches.with_text_columns(docs, text_column, f"{batches.quoted(column)} double",
                                     lambda part: [ranking.score(features(part))])
