"""Log tables written by micro-batches and read back as current state.

A compaction replaces what the logs said up to some micro-batch by smaller
tables. One small file publishes these together with the batches that they
cover, so a reader sees all of a compaction or nothing, and a running stream
can go on writing. Files that are no longer read stay until the operator's
retention rule removes them.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.sources.feed import read_feed_stream
from mailgraph.sources.tables import path_exists

EMAILS = "emails"
CONTACTS = "contacts"
QUARANTINE = "quarantine"
COUNTERS = "batch_counters"
DELIVERIES = "deliveries"


def run_tag(checkpoint: str) -> str:
    """Stable tag of one stream run: the same checkpoint gives the same tag,
    so a restarted run overwrites its own micro-batches."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def write_batch(df: DataFrame, root: str, table: str, run: str, batch_id: int) -> None:
    """Write one micro-batch's rows. Only this run's own output for this
    batch id is replaced (a replay after a failure); nothing else is
    touched."""
    (df.withColumn("run", F.lit(run)).withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run", "batch_id").parquet(f"{root}/{table}"))


def read_log(spark: SparkSession, root: str, table: str, schema: T.StructType,
             upto: list[Row] | None = None) -> DataFrame:
    """All rows logged so far, with their run and batch id: those of the newest
    compaction and those of the batches that it does not cover. With `upto`
    (from `completed`), later batches are left out. The table is empty until a
    micro-batch has written to it."""
    full = T.StructType([*schema.fields, T.StructField("run", T.StringType()),
                         T.StructField("batch_id", T.IntegerType())])
    path = f"{root}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    log = spark.read.schema(full).parquet(path)
    newest = _newest_compaction(spark, root)
    if newest is None or table not in newest["tables"]:
        return log if upto is None else log.where(_within(upto))
    rows = _not_covered(log, newest["covered"])
    if upto is not None:
        rows = rows.where(_within(upto))
    return spark.read.schema(full).parquet(
        _compacted_path(root, newest["version"], table)).unionByName(rows)


_COMPACTIONS = ("version string, tables array<string>, "
                "covered array<struct<run: string, batch_id: int, until: long>>")


def _compacted_path(root: str, version: str, table: str) -> str:
    return f"{root}/_compacted/{version}/{table}"


def _newest_compaction(spark: SparkSession, root: str) -> Row | None:
    path = f"{root}/_compactions"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(_COMPACTIONS).parquet(path).orderBy(F.col("version").desc()).first()


def _within(marks: list[Row]) -> Column:
    """Whether a row is of a batch that `marks` (the last one per run) cover."""
    inside = F.lit(False)
    for mark in marks:
        inside |= (F.col("run") == mark["run"]) & (F.col("batch_id") <= mark["batch_id"])
    return inside


def _not_covered(log: DataFrame, marks: list[Row]) -> DataFrame:
    """Rows of later batches, and of covered ones that were written again since
    (a replay, or a new stream under an old checkpoint's name). Both parts are
    chosen by folder and file time, so covered files are not opened."""
    written = F.unix_millis(F.col("_metadata.file_modification_time"))
    again = F.lit(False)
    for mark in marks:
        again |= _within([mark]) & (written > mark["until"])
    oldest = min(mark["until"] for mark in marks)
    return log.where(~_within(marks)).unionByName(
        log.where(_within(marks) & (written > oldest) & again))


def completed(spark: SparkSession, root: str, last_table: str) -> list[Row]:
    """Per run, its last completed batch and when that ended. `last_table` is
    the log that a batch writes last."""
    path = f"{root}/{last_table}"
    if not path_exists(spark, path):
        return []
    ended = F.max(F.unix_millis(F.col("_metadata.file_modification_time")))
    return (spark.read.schema("run string, batch_id int").parquet(path)
            .groupBy("run").agg(F.max("batch_id").alias("batch_id"), ended.alias("until"))
            .orderBy("run").collect())


def publish_compaction(spark: SparkSession, root: str, covered: list[Row],
                       tables: dict[str, DataFrame]) -> None:
    """Write `tables`, the state after the `covered` batches, and let readers
    take them from now on in place of these batches' logs."""
    version = (datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
               + "-" + uuid.uuid4().hex[:8])
    for table, df in tables.items():
        (df.withColumns({"run": F.lit(version), "batch_id": F.lit(0)})
         .write.mode("errorifexists").parquet(_compacted_path(root, version, table)))
    (spark.createDataFrame([(version, list(tables), covered)], _COMPACTIONS).coalesce(1)
     .write.mode("append").parquet(f"{root}/_compactions"))


def is_compacted(spark: SparkSession, root: str, marks: list[Row]) -> bool:
    """Whether the newest compaction covers just these batches."""
    newest = _newest_compaction(spark, root)
    return newest is not None and list(map(tuple, newest["covered"])) == list(map(tuple, marks))


def read_compacted(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table as the newest compaction stored it, nothing merged on reading."""
    newest = _newest_compaction(spark, root)
    if newest is None:
        raise ValueError(f"{root} was never compacted")
    return spark.read.parquet(_compacted_path(root, newest["version"], table))


def from_earliest(kafka: dict | None) -> dict | None:
    """Options with which a new checkpoint replays the topic from its earliest
    offset. Nothing between two runs is skipped; the logs count records that
    come again once. (An existing checkpoint resumes where it stopped.)"""
    return None if kafka is None else {**kafka, "startingOffsets": "earliest"}


def feed_stream(spark: SparkSession, feed_path: str | None = None,
                kafka: dict | None = None, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Kafka when options are given, else parquet feed files in a folder."""
    if kafka:
        return read_feed_stream(spark, "kafka", kafka=kafka)
    return read_feed_stream(spark, "files", path=feed_path,
                            max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)


def start(stream: DataFrame, handler, checkpoint: str, trigger: dict):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger).start()


def source_progress(spark: SparkSession, query) -> DataFrame:
    """The latest progress of a running stream, one row per source: its
    description, start/end/latest offsets (JSON text as Spark reports them;
    for Kafka, per-partition offsets, whose end minus start is the backlog
    read), rows in the last micro-batch and input/processing rates."""
    import json

    progress = query.lastProgress or {}
    rows = []
    for src in progress.get("sources", []):
        def text(v):
            return None if v is None else (v if isinstance(v, str) else json.dumps(v, sort_keys=True))
        rows.append((progress.get("batchId"), src.get("description"), text(src.get("startOffset")),
                     text(src.get("endOffset")), text(src.get("latestOffset")),
                     int(src.get("numInputRows") or 0),
                     float(src.get("inputRowsPerSecond") or 0.0),
                     float(src.get("processedRowsPerSecond") or 0.0)))
    return spark.createDataFrame(
        rows, "batch_id long, source string, start_offset string, end_offset string, "
              "latest_offset string, rows long, input_rows_per_s double, processed_rows_per_s double")
