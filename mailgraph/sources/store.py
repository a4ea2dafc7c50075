"""Tables that are replaced together.

Each version of a table is a folder of its own. A version counts once it is in
the store's version list, which one small file extends for all tables of a
run: readers see all of them or none, and a run that fails changes nothing
and can be repeated. Old versions are left to the operator's retention rule.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgraph.schemas import STORE_SCHEMAS, conform

_LIST = "version string, table string"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Write new versions of `tables`, with their fixed schemas, and publish
    them at once."""
    version = (datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
               + "-" + uuid.uuid4().hex[:8])
    for name, df in tables.items():
        conform(df, STORE_SCHEMAS[name]).write.mode("errorifexists").parquet(f"{root}/{name}/v={version}")
    _announce(spark, root, version, list(tables))


def _announce(spark: SparkSession, root: str, version: str, names: list[str]) -> None:
    (spark.createDataFrame([(version, name) for name in names], _LIST).coalesce(1)
     .write.mode("append").parquet(f"{root}/_versions"))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest published version of a table."""
    versions = spark.read.schema(_LIST).parquet(f"{root}/_versions")
    version = versions.where(F.col("table") == name).agg(F.max("version")).first()[0]
    return spark.read.schema(STORE_SCHEMAS[name]).parquet(f"{root}/{name}/v={version}")
