"""Sinks: numbered JSON batch files, the record feed, and keyed tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.config import EXPORT_BATCH_SIZE, ship_package
from mailgraph.schemas import RECORD_FIELDS


def record_json(df: DataFrame) -> F.Column:
    """A record as a JSON object of the thirteen fields, nulls kept and
    non-ASCII text unescaped."""
    return F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]),
                     {"ignoreNullFields": "false"})


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batch_arrays(batch_size: int):
    """Group each partition's JSON records into JSON arrays of at most
    batch_size records (one output row per array)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for b in batches:
            pending.extend(b["j"].tolist())
            while len(pending) >= batch_size:
                chunk, pending = pending[:batch_size], pending[batch_size:]
                yield pd.DataFrame({"value": ["[" + ",".join(chunk) + "]"]})
        if pending:
            yield pd.DataFrame({"value": ["[" + ",".join(pending) + "]"]})
    return run


def write_record_batches(records: DataFrame, out_dir: str,
                         batch_size: int = EXPORT_BATCH_SIZE) -> int:
    """Write records as batch_000000.json, batch_000001.json, ... each a
    JSON array of at most `batch_size` records. Returns the file count.

    Records are serialized on the JVM and grouped per partition (no
    shuffle). Files are written to a hidden staging folder and renamed into
    place one by one, so no partly written batch file is ever visible. A
    folder that already holds batch files is refused.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    spark = records.sparkSession
    ship_package(spark)
    fs, target = _hadoop_fs(spark, out_dir)
    existing = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        out_dir.rstrip("/") + "/batch_*.json"))
    if existing is not None and len(existing) > 0:
        raise FileExistsError(f"{out_dir} already holds {len(existing)} batch files")
    fs.mkdirs(target)
    staging = out_dir.rstrip("/") + f"/_staging-{uuid.uuid4().hex}"
    arrays = (records.select(record_json(records).alias("j"))
              .mapInPandas(_batch_arrays(batch_size),
                           T.StructType([T.StructField("value", T.StringType())])))
    arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(staging)
    _, stage_path = _hadoop_fs(spark, staging)
    parts = sorted((s.getPath() for s in fs.listStatus(stage_path)
                    if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    jvm = spark.sparkContext._jvm

    def move(item):
        i, src = item
        dst = jvm.org.apache.hadoop.fs.Path(target, f"batch_{i:06d}.json")
        if not fs.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(move, enumerate(parts)))
    fs.delete(stage_path, True)
    return len(parts)


def feed_messages(records: DataFrame) -> DataFrame:
    """Feed messages: key = file path, value = the JSON record."""
    return records.select(F.col("file_path").alias("key"), record_json(records).alias("value"))


def kafka_sink_options(kafka: dict) -> dict:
    """The connection options of `kafka`. A send counts only when all in-sync
    replicas acknowledge it, whatever the caller set."""
    return {**{k: v for k, v in kafka.items() if k.startswith("kafka.")}, "kafka.acks": "all"}


def publish_records(records: DataFrame, kafka: dict, topic: str) -> None:
    """Publish records to a Kafka topic, keyed by file path. The Kafka sink
    retries failed sends, and a failed task is re-run by Spark."""
    (feed_messages(records).write.format("kafka").options(**kafka_sink_options(kafka))
     .option("topic", topic).save())


def publish_files(records: DataFrame, folder: str, topic: str) -> None:
    """Write records to a new folder of feed files, as the stream jobs read
    them. Offsets tell the folder's rows apart."""
    arrived = F.current_timestamp()
    (feed_messages(records).select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        arrived.alias("arrived_at"), "key", "value").write.mode("errorifexists").parquet(folder))
