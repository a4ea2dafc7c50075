"""Stored tables: one parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph import schemas

MAIL_FEED = "mail_feed"
MAIL_RAW = "mail_raw"
MODEL_SCORES = "model_scores"
EDGE_DOCS = "edge_docs"
SENTIMENT_LEXICON = "sentiment_lexicon"

STORED_TABLES = (MAIL_FEED, MAIL_RAW, MODEL_SCORES, EDGE_DOCS, SENTIMENT_LEXICON)

_SCHEMAS = {
    MAIL_FEED: schemas.FEED_SCHEMA,
    MAIL_RAW: schemas.RAW_MESSAGE_SCHEMA,
    MODEL_SCORES: schemas.MODEL_SCORE_SCHEMA,
    EDGE_DOCS: schemas.EDGE_DOC_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """The path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path is there; storage faults are raised."""
    p, files = _located(spark, path)
    return files.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder; a missing path and storage faults are raised."""
    p, files = _located(spark, path)
    return files.getFileStatus(p).isDirectory()


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; known tables are read with their fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_counts(spark: SparkSession, base: str,
                 names=STORED_TABLES) -> DataFrame:
    """Row count per table; 0 for a table that is missing or unreadable.

    Counting parquet rows reads only footers, so this stays cheap at any
    size. Each count is one scalar action.
    """
    rows = []
    for name in names:
        try:
            n = spark.read.parquet(table_path(base, name)).count()
        except Exception:
            n = 0
        rows.append((name, int(n)))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SENTIMENT_LEXICON).select(
        F.col("word"), F.col("polarity"))
