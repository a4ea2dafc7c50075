"""Shared constants and session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Substring that marks an address as internal to the organisation.
INTERNAL_MARKER = "corvane"

# Placeholder shown for a missing or empty subject ("no subject").
NO_SUBJECT = "(无主题)"

# Model whose scores feed the email table.
PRIMARY_MODEL = "distil-sst2-en"
SECONDARY_MODEL = "senti-small-v2"

# Longest cleaned body handed to a scorer.
CLEAN_BODY_MAX_CHARS = 4000

# Records per exported JSON batch file.
EXPORT_BATCH_SIZE = 5000

# Feed topic of the email records.
RECORD_TOPIC = "mail.records"

# PageRank settings.
PAGERANK_RESET = 0.15
PAGERANK_ITERATIONS = 10


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Record times are written as UTC text and all hour buckets and formatted
    times are defined in UTC, so every table-level query runs in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (`spark.checkpoint.dir`, or the SparkContext's
    checkpoint directory). Only a local-mode session without a setting gets
    a private temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="mailgraph-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique (not yet existing) folder path under the checkpoint
    root for one run; writers create it."""
    return f"{checkpoint_root(spark)}/mailgraph/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (pandas UDFs, mapInPandas) call
    this once per session: the package is zipped in memory, written into
    the shared checkpoint folder through the Hadoop file system API, and
    added with addPyFile, which Spark distributes to every executor.
    Harmless when the package is already installed there.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{checkpoint_root(spark)}/mailgraph/pyfiles-{uuid.uuid4().hex[:12]}/mailgraph.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
