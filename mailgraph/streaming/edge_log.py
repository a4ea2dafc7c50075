"""The edge table that a stream keeps current.

A micro-batch logs its deliveries and contacts first. `update` then computes
the edges of the sender-recipient pairs that the batch touches: the pairs of
its own documents and those of their earlier deliveries. It appends them as
the pairs' newest version. All other edges stay as they are, and reading the
table touches neither mail nor contacts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.operators import edges as E
from mailgraph.operators import records as R
from mailgraph.operators.lineage import pinned
from mailgraph.streaming import logs as L

EDGES = "edges"
PAIR = list(E.EDGE_KEY)
DELIVERY = list(R.DELIVERY_ORDER)


def current_contacts(contacts: DataFrame, deliveries: DataFrame, key: str,
                     position: str) -> DataFrame:
    """The contacts of the latest delivery of each document, once each.
    `key` names the document, `position` tells its contacts apart."""
    wanted = deliveries.select(key, *DELIVERY).join(
        contacts.select(key).distinct(), key, "left_semi")
    return (contacts.join(R.keep_latest(wanted, key), [key, *DELIVERY], "left_semi")
            .dropDuplicates([key, position]))


def update(docs: DataFrame, contacts: DataFrame, deliveries: DataFrame, key: str, position: str,
           aggregate: Callable[[DataFrame], DataFrame], root: str, run: str,
           batch_id: int) -> None:
    """Write the edges of all pairs that the documents `docs` (column `key`)
    touch. `contacts` and `deliveries` are the whole logs, with this batch."""
    touched = pinned(contacts.join(docs.select(key), key, "left_semi").select(*PAIR).distinct())
    try:
        ours = contacts.join(touched, PAIR, "left_semi")
        edges = aggregate(current_contacts(ours, deliveries, key, position))
        # pairs that a newer delivery dropped get a row without weight
        rows = touched.join(edges, PAIR, "left").select(*edges.columns)
        schema = edges.schema
        log = _log(docs.sparkSession, root, schema)
        # a replayed batch replaces its own rows, so they don't count
        others = log.where((F.col("run") != run) | (F.col("batch_id") != batch_id))
        version = (others.agg(F.max("version")).first()[0] or 0) + 1
        L.write_batch(rows.withColumn("version", F.lit(version).cast("long")),
                      root, EDGES, run, batch_id)
    finally:
        touched.unpersist()


def _log(spark: SparkSession, root: str, schema: T.StructType, upto=None) -> DataFrame:
    return L.read_log(spark, root, EDGES, T.StructType(
        [*schema.fields, T.StructField("version", T.LongType())]), upto)


def latest(spark: SparkSession, root: str, schema: T.StructType, upto=None) -> DataFrame:
    """The newest version of each edge that still has mail."""
    return R.keep_latest(_log(spark, root, schema, upto), PAIR, order=("version",)).where(
        F.col("weight").isNotNull())


def read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The edge table as of the last micro-batch."""
    return latest(spark, root, schema).select(*schema.names)
