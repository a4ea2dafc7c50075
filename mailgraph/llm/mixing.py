"""Mixing sources to target weights by proportionate-fair scheduling.

The mix is a sequence of slots, each a block of documents of one source. A
source of weight w (its share of the slots) may place its j-th block from
slot floor((j - 1) / w) on and must have placed it by slot ceil(j / w). Each
slot goes to the source whose open block is due earliest. At every point of
the mix each source then is less than one block away from its target.

The times come from the exact weights, in whole numbers, over the whole mix.
One task makes the schedule and holds only the sources' next blocks; the
schedule itself is a table that the documents' blocks are joined with.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.config import ship_package
from mailgraph.llm.batches import quoted
from mailgraph.llm.tables import stored

BLOCK = 16
# Documents whose order is drawn in one task.
BUCKET = 2_000
# Slots that the schedule hands on at a time.
SLOTS = 100_000


def whole_weights(weights: list) -> list[int]:
    """Whole numbers in exactly the proportions of the weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("every source needs a weight above 0")
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    return [int(w * scale) for w in exact]


def schedule(weights: list[int], needed: list[int], length: int) -> Iterator[int]:
    """The source of each of `length` slots, earliest deadline first. The
    first `needed` blocks of each source are due by the end. Stops at a slot
    where a block is overdue."""
    total = sum(weights)
    releases = [(0, i, 1) for i in range(len(weights))]
    due: list[tuple[int, int, int]] = []
    for slot in range(length):
        while releases and releases[0][0] <= slot:
            _, i, j = heapq.heappop(releases)
            end = -(-j * total // weights[i])
            heapq.heappush(due, (min(end, length) if j <= needed[i] else end, i, j))
        end, i, j = heapq.heappop(due)
        if end <= slot:
            return
        yield i
        heapq.heappush(releases, (j * total // weights[i], i, j + 1))


def mix_length(weights: list[int], documents: list[int], block: int) -> int:
    """Slots of a mix that has room for every document. It ends with the
    source that has the most documents for its weight, or a little later if
    the last blocks of many sources don't fit in before."""
    total = sum(weights)
    needed = [-(-n // block) for n in documents]
    length = max(-(-n * total // (w * block)) for n, w in zip(documents, weights))
    while True:
        least = [max(n, w * length // total) for n, w in zip(needed, weights)]
        if sum(least) <= length:
            placed = Counter(schedule(weights, needed, length))
            if all(placed[i] >= n for i, n in enumerate(least)):
                return length
        length += length // 16 + 1


def _slots(weights: list[int], documents: list[int], block: int) -> Iterator[pa.RecordBatch]:
    needed = [-(-n // block) for n in documents]
    slots = schedule(weights, needed, mix_length(weights, documents, block))
    turns, start = [0] * len(weights), 0
    while part := list(islice(slots, SLOTS)):
        turn = []
        for i in part:
            turn.append(turns[i])
            turns[i] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(turn, pa.int64()),
             pa.array(range(start, start + len(part)), pa.int64())], ["of", "turn", "slot"])
        start += len(part)


def tempered(counts: dict, power: float) -> dict:
    """Target weights from document counts, flattened by a power below 1."""
    return {k: n ** power for k, n in counts.items() if n}


def mixed(docs: DataFrame, weights: dict | None = None, id_column: str = "doc_id",
          source_column: str = "source", power: float = 0.7, block: int = BLOCK,
          seed: int = 0) -> DataFrame:
    """The mix: `docs` with `slot` (from 0), `place` (within the slot's block)
    and `repeat` (0 for a document's first use). Sort by slot and place to
    read it.

    `weights` maps every source to its target share; by default each source
    weighs its count of documents to `power`. Each document is used at least
    once: the mix is as long as the source with the most documents for its
    weight needs, and the others start over, in the same random order. Null
    is a source like others. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    made = ("slot", "place", "repeat")
    rows = docs.drop(*made)
    source = F.col(quoted(source_column)).cast("string")
    key = F.col(quoted(id_column))
    counts = {r["source"]: r["count"] for r in
              rows.groupBy(source.alias("source")).count().toLocalIterator()}
    if not counts:
        return rows.select("*", *(F.lit(0).cast("long").alias(c) for c in made))
    if weights is not None and set(counts) - set(weights):
        raise ValueError(f"no weight for {sorted(map(str, set(counts) - set(weights)))}")
    names = sorted(counts, key=lambda k: (k is not None, k))
    documents = [counts[k] for k in names]
    shares = weights or tempered(counts, power)
    whole = whole_weights([shares[k] for k in names])
    ship_package(spark)
    slots = stored(spark.range(0, 1, 1, 1).mapInArrow(
        lambda _: _slots(whole, documents, block), "of int, turn long, slot long"))
    blocks = {r["of"]: r["count"] for r in slots.groupBy("of").count().toLocalIterator()}
    room = block * sum(blocks.values())
    # a source's last block is only as full as its weight and documents ask
    uses = [max(n, block * (blocks[i] - 1) + 1, min(block * blocks[i], room * w // sum(whole)))
            for i, (n, w) in enumerate(zip(documents, whole))]
    plan = spark.createDataFrame(
        [(i, k, n, uses[i], -(-n // BUCKET)) for i, (k, n) in enumerate(zip(names, documents))],
        "of int, name string, documents long, uses long, buckets long")

    # random ranks without one task per source: a hash cuts large sources into
    # buckets, whose sizes give each bucket's first rank
    dealt = (rows.select(F.struct("*").alias("row"), source.alias("source"), key.alias("key"),
                         F.xxhash64(key, F.lit(seed)).alias("draw"))
             .join(F.broadcast(plan.select("of", "name", "buckets")),
                   F.col("source").eqNullSafe(F.col("name")))
             .withColumn("bucket", F.pmod("draw", "buckets")))
    ranked = (dealt.select("row", "draw", "key", F.struct("of", "bucket").alias("part"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("part").orderBy("draw", "key")) - 1))

    # each use of a bucket, with the slots of the blocks that it reaches into
    last = F.least(F.col("start") + F.col("count"), F.col("uses")) - 1
    used = (dealt.groupBy("of", "bucket").count()
            .withColumn("before", F.sum("count").over(Window.partitionBy("of").orderBy("bucket"))
                        - F.col("count"))
            .join(F.broadcast(plan), "of")
            .withColumn("repeat", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(
                (F.col("uses") - 1 - F.col("before")) / F.col("documents")))))
            .withColumn("start", F.col("before") + F.col("repeat") * F.col("documents"))
            .withColumn("turn", F.explode(F.sequence(
                F.floor(F.col("start") / block), F.floor(last / block))))
            .join(slots, ["of", "turn"])
            .groupBy(F.struct("of", "bucket").alias("part"), "repeat", "start", "uses")
            .agg(F.sort_array(F.collect_list("slot")).alias("slots")))

    use = F.col("start") + F.col("rank")
    turn = F.floor(use / block) - F.floor(F.col("start") / block)
    return (ranked.join(stored(used), "part").where(use < F.col("uses"))
            .select("row.*", F.get("slots", turn.cast("int")).alias("slot"),
                    (use % block).alias("place"), "repeat"))
