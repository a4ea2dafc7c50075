"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For every anchor the most similar rows of its own label are its positives.
The hard negatives of a positive are the most similar rows of other labels
among those that come close to the positive's score but don't pass it.

A task reads its rows in blocks. A block has, for each dimension, its rows
in the order of that component. An anchor reads the lists from the end that
its own component's sign favours, and every row it meets gets its exact score.
No row further down can score more than the entries just reached together
would: once this threshold is strictly below the k-th score of each of the
anchor's windows, the rest of the block is skipped. Anchors take these steps
together, so that a row that is met is scored for all of them in one matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm.batches import quoted
from mailgraph.llm.tables import stored

ANCHORS_PER_PASS = 100_000  # held by every task, with their best rows
GROUP = 256  # anchors that read a block together
FIRST_DEPTH = 4

_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """Ids, labels and vectors, and each anchor's windows of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of `width` numbers, cut or filled with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(np.asarray(vectors.offsets))
    flat = np.asarray(vectors.flatten()).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


class _Best:
    """The `k` best rows of every window (slot) so far."""

    def __init__(self, low: np.ndarray, k: int) -> None:
        self.k, self.bar = k, low.astype(np.int64).copy()
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        """Rows below a slot's `bar` are no use to it any more."""
        old = np.isin(self.slot, slot)
        slots, scores, ids = (np.concatenate([a[old], b]) for a, b in (
            (self.slot, slot), (self.score, score), (self.id, id_)))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        last = place == self.k - 1
        self.bar[slots[last]] = scores[last]
        kept = place < self.k
        self.slot, self.score, self.id = (np.concatenate([a[~old], b[kept]]) for a, b in (
            (self.slot, slots), (self.score, scores), (self.id, ids)))


def _read(x: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: Anchors, group: np.ndarray,
          same: bool, best: _Best, lists: tuple) -> None:
    """Let a group of anchors read a block of rows `x` with its `lists`."""
    ends, order, depths = lists
    n, windows = len(x), anchors.low.shape[1]
    a = anchors.vectors[group]
    exact = x.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(x).max(initial=0)) < 2.0 ** 53
    kind = np.float64 if exact else np.int64
    depth, start = 0, 0
    while start < n and len(group):
        # what an unread row can score at most
        a = anchors.vectors[group]
        top = (np.maximum(a, 0) * ends[n - 1 - depth] + np.minimum(a, 0) * ends[depth]).sum(axis=1)
        slots = group[:, None] * windows + np.arange(windows)
        open_ = (top[:, None] >= best.bar[slots]) & (anchors.high[group] >= anchors.low[group])
        group = group[open_.any(axis=1)]
        depth = max(FIRST_DEPTH, 4 * depth)
        stop = n if 4 * depth * x.shape[1] >= n or depth >= n else int(np.searchsorted(depths, depth))
        met = order[start:stop]
        start = stop
        if not len(group) or not len(met):
            continue
        scores = (anchors.vectors[group].astype(kind) @ x[met].astype(kind).T).astype(np.int64)
        allowed = ((labels[met] == anchors.labels[group, None]) == same) & (ids[met] != anchors.ids[group, None])
        found = []
        for w in range(windows):
            fits = (allowed & (scores >= best.bar[group * windows + w][:, None])
                    & (scores <= anchors.high[group, w][:, None]))
            i, j = np.nonzero(fits)
            found.append((group[i] * windows + w, scores[i, j], ids[met[j]]))
        slot, score, id_ = (np.concatenate(c) for c in zip(*found))
        if len(slot):
            best.add(slot, score, id_)


def _lists(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted components of each dimension, the rows in the order in which
    reading the lists from both ends meets them, and the depths of that."""
    n = len(x)
    by = np.argsort(x, axis=0, kind="stable")
    rank = np.empty_like(by)
    np.put_along_axis(rank, by, np.arange(n)[:, None], axis=0)
    depth = np.minimum(rank, n - 1 - rank).min(axis=1, initial=n)
    order = np.argsort(depth, kind="stable")
    return np.take_along_axis(x, by, axis=0), order, depth[order]


def _search(held, same: bool, k: int):
    """The best rows of every window among a task's rows."""
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = held.value
        best = _Best(anchors.low.reshape(-1), k)
        by_label = np.argsort(anchors.labels, kind="stable")
        known = anchors.labels[by_label]
        for batch in rows:
            ids, labels = (np.asarray(batch[c]) for c in ("id", "label"))
            x = _matrix(batch["vector"], anchors.vectors.shape[1])
            if same:  # rows lie in runs of equal labels
                cuts = np.flatnonzero(np.diff(labels)) + 1
                blocks = [(a, b, by_label[slice(*np.searchsorted(known, [labels[a], labels[a] + 1]))])
                          for a, b in zip([0, *cuts], [*cuts, len(labels)]) if b > a]
            else:
                blocks = [(0, len(x), np.arange(len(anchors.ids)))]
            for a, b, readers in blocks:
                if len(readers) and b > a:
                    lists = _lists(x[a:b])
                    for i in range(0, len(readers), GROUP):
                        _read(x[a:b], ids[a:b], labels[a:b], anchors, readers[i:i + GROUP], same, best, lists)
        windows = anchors.low.shape[1]
        for i in range(0, len(best.slot), 100_000):
            slot = best.slot[i:i + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.ids[slot // windows]), pa.array((slot % windows).astype(np.int32)),
                 pa.array(best.id[i:i + 100_000]), pa.array(best.score[i:i + 100_000])],
                ["anchor_id", "window", "id", "score"])
    return run


def _ranked(rows: DataFrame, anchors: Anchors, same: bool, k: int) -> DataFrame:
    """The `k` best rows of every window among all rows, with their ranks."""
    held = rows.sparkSession.sparkContext.broadcast(anchors)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(_search(held, same, k), "anchor_id long, window int, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchor: Column, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label", scale: float = 256,
                   positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """For each row for which `anchor` holds, and each of its `positives`: the
    `negatives` best rows of other labels that score at least `least_percent`
    percent of the positive and at most as much. Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    A row's score is its inner product with the anchor, in whole numbers:
    components are floor(scale * x), cut where a score would pass 64 bits.
    Equal scores are in the order of ids. Rows without an id, label or vector,
    or with a component that is null or not finite, take no part. Of rows that
    repeat an id the one with the smallest label and vector counts. Missing
    components of shorter vectors are 0.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vector = F.col(quoted(vector_column))
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limit = F.least(F.floor(F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size(vector), F.lit(1)))),
                    F.lit(2 ** 31 - 1))
    whole = F.transform(vector, lambda v: F.greatest(-limit, F.least(
        limit, F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), v.cast("double") * scale))))).cast("int"))
    row = F.struct(F.col(quoted(label_column)).cast("long").alias("label"), whole.alias("vector"),
                   F.coalesce(anchor, F.lit(False)).alias("anchor"))
    rows = (rows.where(F.col(quoted(label_column)).isNotNull() & vector.isNotNull() & finite)
            .select(F.col(quoted(id_column)).cast("long").alias("id"), row.alias("row"))
            .where("id IS NOT NULL").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = stored(rows.sortWithinPartitions("label", "id"))
    count = rows.where("anchor").count()
    # tasks hold their best rows to the end, so their number is that of the cores
    spread = rows.select("id", "label", "vector").coalesce(2 * spark.sparkContext.defaultParallelism)
    found, passes = None, max(1, -(-count // anchors_per_pass))
    for i in range(passes):
        part = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(passes)) == i)).toArrow()
        ids, labels = (part[c].to_numpy() for c in ("id", "label"))
        everything = np.full((len(ids), 1), _LOWEST), np.full((len(ids), 1), _HIGHEST)
        anchors = Anchors(ids, labels, _matrix(part["vector"]), *everything)
        near = stored(_ranked(spread, anchors, True, positives))
        chosen = near.toArrow()  # `positives` rows per anchor of this pass
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, chosen["anchor_id"].to_numpy(), sorter=order)]
        score = chosen["score"].to_numpy()
        low, high = np.full((len(ids), positives), 0), np.full((len(ids), positives), -1)
        place = chosen["rank"].to_numpy() - 1
        # ceil(least_percent * score / 100) without leaving whole numbers
        low[at, place] = [-(-least_percent * s // 100) for s in score.tolist()]
        high[at, place] = score
        far = _ranked(spread, anchors._replace(low=low, high=high), False, negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        made = far.join(pairs, ["anchor_id", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        found = made if found is None else found.unionByName(made)
    return found
