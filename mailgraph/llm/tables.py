"""Intermediate tables and stored inputs of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailgraph.config import scratch_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """`df`, computed once and read back from a Parquet table in the shared
    checkpoint folder.

    A lost executor costs nothing that was written, the plan starts anew,
    and the shuffle files behind the table are given back at once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "table")
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table `name` of the folder `base`."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
