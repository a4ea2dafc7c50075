"""Ordered work within groups of any size.

A window over a group puts the whole group into one task. Here rows are dealt
by range of (group, order), so that a large group covers several parts; each
part does its share, and a small table with one row per group and part tells
what came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgraph.operators.lineage import cut


def spread(df: DataFrame, order: list, parts: int | None = None) -> DataFrame:
    """`df` dealt by range of `order` (columns; equal rows stay together), with
    the number of the range in `part`."""
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut(df.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))


def with_positions(df: DataFrame, group: str, order: list, parts: int | None = None) -> DataFrame:
    """`df` with each row's 1-based `position` in its group by `order` (which
    tells all rows apart) and the group's `size`."""
    rows = spread(df, [F.col(group), *order], parts)
    earlier = Window.partitionBy(group).orderBy("part")
    counts = (rows.groupBy(group, "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(earlier) - F.col("n"))
              .withColumn("size", F.sum("n").over(Window.partitionBy(group))).drop("n"))
    inside = Window.partitionBy(group, "part").orderBy(*order)
    return (rows.withColumn("position", F.row_number().over(inside)).join(counts, [group, "part"])
            .withColumn("position", F.col("position") + F.col("before")).drop("part", "before"))


def latest_before(df: DataFrame, keys: list[str], time: str, value: str,
                  parts: int | None = None) -> DataFrame:
    """`df` with `latest`: the greatest non-null `value` (a struct that begins
    with the time) among the key's rows of strictly smaller `time`."""
    rows = spread(df, [*keys, time], parts)
    carried = (rows.groupBy(*keys, "part").agg(F.max(value).alias("last"))
               .withColumn("carried", F.max("last").over(
                   Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
               .drop("last"))
    micros = F.unix_micros(time)
    before = Window.partitionBy(*keys, "part").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("latest", F.max(value).over(before)).join(carried, [*keys, "part"])
            .withColumn("latest", F.coalesce("latest", "carried")).drop("part", "carried"))
