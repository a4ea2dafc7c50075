"""Near-duplicate documents: SuperMinHash signatures, banding, exact
verification and grouping.

1. Every text becomes its set of distinct five-word shingles. Texts with
   equal sets form one class; only its smallest id goes on.
2. SuperMinHash signatures are cut into bands; classes that agree on a
   whole band are candidates. Candidates that hang together form clusters.
3. Within a cluster, full shingle sets are compared: a block of classes is
   indexed and the other classes stream past it, so that no pair is written
   out unless it joins two groups. Small clusters are one block. In larger
   ones most classes join a group through the first block; those outside
   the cluster's largest group are then indexed too, block by block, which
   leaves no pair of different groups untested.
4. Links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.components import components
from mailgraph.llm.tables import stored

BANDS = 40
ROWS_PER_BAND = 5
BLOCK = 256
STREAM = 4096

_U64 = np.uint64


def super_minhash(hashes: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of `slots` values per set.

    `hashes` holds the sets' elements one set after another, `sizes` their
    counts. In round j every element draws a value j + r with r in [0, 1)
    for the j-th slot of its own random permutation; a slot keeps the
    smallest value. Later rounds only give larger values, so a set is done
    as soon as all of its slots are filled.
    """
    sets = np.repeat(np.arange(len(sizes)), sizes)
    empty = _U64(np.iinfo(np.uint64).max)
    out = np.full(len(sizes) * slots, empty, _U64)
    order = None
    for j in range(slots):
        draw = batches.mix(hashes + _U64(0x9E3779B97F4A7C15 * (j + 1) & (2 ** 64 - 1)))
        pick = j + (draw >> _U64(40)).astype(np.int64) % (slots - j)
        value = _U64(j << 40) | (draw & _U64((1 << 40) - 1))
        slot = pick if order is None else order[np.arange(len(pick)), pick]
        np.minimum.at(out, sets * slots + slot, value)
        go_on = (out.reshape(-1, slots) == empty).any(axis=1)[sets]
        if not go_on.any():
            break
        hashes, sets, pick = hashes[go_on], sets[go_on], pick[go_on]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.min_scalar_type(slots)), (len(sets), 1))
        else:
            order = order[go_on]
        order[np.arange(len(pick)), pick] = order[:, j]
    return out.reshape(-1, slots)


def _sign(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for part in batches.slices(batch, "text"):
            words, first = batches.word_hashes(*batches.text_buffer(part.column("text")))
            sets = batches.shingle_sets(words, first)
            sizes = np.array([len(s) for s in sets], np.int64)
            every = np.concatenate(sets)
            signatures = super_minhash(every, sizes, BANDS * ROWS_PER_BAND)
            bands = np.zeros((len(sets), BANDS), _U64) + np.arange(BANDS, dtype=_U64)
            for i in range(ROWS_PER_BAND):
                bands = batches.mix(bands * _U64(0x2545F4914F6CDD1D)
                                    + signatures[:, i::ROWS_PER_BAND])
            ends = np.concatenate([[0], np.cumsum(sizes)])
            keys = [np.concatenate([np.zeros(1, _U64), np.cumsum(batches.mix(every + _U64(c)))])
                    for c in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(sizes),
                *(pa.array((k[ends[1:]] - k[ends[:-1]]).view(np.int64)) for k in keys),
                pa.FixedSizeListArray.from_arrays(
                    pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
            ], ["id", "n_shingles", "key_a", "key_b", "bands"])


def _sets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for part in batches.slices(batch, "text"):
            words, first = batches.word_hashes(*batches.text_buffer(part.column("text")))
            sets = [s.tobytes() for s in batches.shingle_sets(words, first)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("cluster"), pa.array(sets, pa.binary())],
                ["id", "cluster", "shingles"])


class _Block:
    """Indexed shingle sets of one block, and which of them are joined."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.sets: list[np.ndarray] = []
        self.parent: list[int] = []
        self.shingles = None

    def add(self, id_: int, shingles: np.ndarray) -> None:
        self.parent.append(len(self.ids))
        self.ids.append(id_)
        self.sets.append(shingles)

    def build(self) -> None:
        self.sizes = np.array([len(s) for s in self.sets])
        every = np.concatenate(self.sets)
        order = np.argsort(every, kind="stable")
        self.owners = np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        self.shingles = every[order]

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def links(self, id_: int, shingles: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
        """Links of a set to the block that join groups not yet joined."""
        low = np.searchsorted(self.shingles, shingles, "left")
        counts = np.searchsorted(self.shingles, shingles, "right") - low
        steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(self.owners[np.repeat(low, counts) + steps],
                             minlength=len(self.sizes))
        union = self.sizes + len(shingles) - shared
        first = None
        for i in np.flatnonzero(100 * shared >= percent * union).tolist():
            if self.ids[i] == id_:
                continue
            r = self.root(i)
            if first is None:
                first = r
                yield id_, self.ids[i]
            elif r != first:
                self.parent[r] = first
                yield id_, self.ids[i]


def _compare(percent: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block = None, _Block()
        for batch in rows:
            found = []
            for *group, probe, id_, data in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    key, block = group, _Block()
                shingles = np.frombuffer(data, _U64)
                if not probe:
                    block.add(id_, shingles)
                elif block.ids:
                    if block.shingles is None:
                        block.build()
                    found.extend(block.links(id_, shingles, percent))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def _links(indexed: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Links between classes of the same (cluster, block): every indexed
    class against every probing one. Probes are dealt over `streams` tasks,
    each with its own copy of the block."""
    indexed = indexed.select(
        "cluster", "block", F.explode(F.sequence(F.lit(0), F.col("streams") - 1)).alias("stream"),
        F.lit(False).alias("probe"), "id", "shingles")
    probes = probes.select(
        "cluster", "block", F.pmod(F.xxhash64("id", F.lit(3)), "streams").cast("int").alias("stream"),
        F.lit(True).alias("probe"), "id", "shingles")
    return (indexed.unionByName(probes)
            .repartition("cluster", "block", "stream")
            .sortWithinPartitions("cluster", "block", "stream", "probe")
            .mapInArrow(_compare(percent), "a long, b long"))


def _spread(per: int, count: str = "members"):
    return F.ceil(F.col(count) / per).cast("int")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 75) -> DataFrame:
    """One row per document: its id, `n_shingles` (distinct five-word
    shingles; a shorter text is one shingle), `component_id` (the smallest
    id that can be reached over links) and `kept` (it is that id).

    Two documents are linked if their shingle sets overlap by at least
    `percent` percent of their union. Null, empty and blank texts have no
    shingles and are linked with nothing. Of rows that repeat an id, each
    stays a row, with the links of all. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(
        _sign, "id long, n_shingles long, key_a long, key_b long, bands array<long>"))
    keys = ["n_shingles", "key_a", "key_b"]
    classes = stored(signed.where("n_shingles > 0").groupBy(*keys)
                  .agg(F.min("id").alias("class"), F.count("*").alias("copies")))
    first = signed.join(classes.select("class").distinct(), F.col("id") == F.col("class"),
                        "left_semi")

    banded = first.select("id", F.explode("bands").alias("band"))
    heads = stored(banded.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last"))
                .where("head < last").drop("last"))
    candidates = banded.join(heads, "band").select(F.col("head").alias("a"), F.col("id").alias("b"))
    clusters = components(candidates).withColumnRenamed("component", "cluster")

    sizes = stored(clusters.groupBy("cluster").agg(F.count("*").alias("members")))
    sets = stored(texts.join(clusters, "id")
               .mapInArrow(_sets, "id long, cluster long, shingles binary")
               .join(sizes, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), _spread(BLOCK)).cast("int"))
               .withColumn("streams", _spread(STREAM)))
    links = stored(_links(sets.where("block = 0"), sets.withColumn("block", F.lit(0)), percent))

    rest = sets.where("block > 0").drop("block")
    if not rest.isEmpty():
        groups = components(links)
        rest = rest.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        largest = (rest.groupBy("cluster", "component").agg(F.count("*").alias("n"))
                   .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component"))
                                           .alias("largest")))
        outside = stored(rest.join(largest, "cluster").where("component <> largest")
                      .select("cluster", "id"))
        blocks = stored(outside.groupBy("cluster").agg(_spread_count(BLOCK).alias("blocks")))
        indexed = (rest.join(outside, ["cluster", "id"], "left_semi").join(blocks, "cluster")
                   .withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), "blocks").cast("int")))
        probes = rest.join(blocks, "cluster").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        links = links.unionByName(_links(indexed, probes, percent))

    merged = components(links)
    per_class = classes.join(merged, F.col("class") == F.col("id"), "left").select(
        *keys, F.coalesce("component", "class").alias("component_id"))
    return (signed.select("id", *keys).join(per_class, keys, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def _spread_count(per: int):
    return F.ceil(F.count("*") / per).cast("int")
