"""WARC archives: a deterministic sharded writer and its reader.

Records are dealt to shards by ranges of their key and sorted within them,
so a shard's content depends on its records alone. Each record is a gzip
member of its own; a shard rolls to the next file when the compressed size
passes a limit. Files are written under temporary names, renamed when
complete, and listed in a manifest. Readers open only what the manifest
lists, so a lost or repeated task leaves no trace in the archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.config import ship_package
from mailgraph.llm import batches
from mailgraph.llm.tables import stored

# Keys in a shard's range, compressed bytes at which a file is full, and the
# smallest payload that a revisit record may stand for.
KEYS_PER_SHARD = 2_000
FILE_BYTES = 128 << 20
REVISIT_BYTES = 1_000
# Compressed bytes that a task reads back.
TASK_BYTES = 4 << 20

_MANIFEST = "file string, shard long, records long, bytes long, sha256 string"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 20


def _clean(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def record(key: int, uri: str | None, payload: bytes, digest: str, date: str,
           refers_to: int | None) -> bytes:
    """One WARC/1.1 record. Its id derives from key and digest, so writing it
    again gives the same bytes. A revisit keeps the HTTP header, with the
    payload's length, and leaves the payload out."""
    def name(k: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{k} {digest}')}>"

    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name(key)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
            "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}", f"Record-Key: {key}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_clean(uri)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"Refers-To-Key: {refers_to}",
                 f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


class _File:
    """An archive file under a temporary name until `commit`."""

    def __init__(self, fs: pafs.FileSystem, folder: str, shard: int, number: int) -> None:
        self.name = f"{shard:012d}-{number:05d}.warc.gz"
        self.fs, self.folder, self.shard = fs, folder, shard
        self.temporary = f"{folder}/_temporary-{uuid.uuid4().hex}-{self.name}"
        self.out = fs.open_output_stream(self.temporary, compression=None)
        self.records = self.bytes = 0
        self.sum = hashlib.sha256()

    def write(self, data: bytes) -> None:
        # gzip members with no time stamp: equal records give equal bytes
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = member.compress(data) + member.flush()
        self.out.write(packed)
        self.sum.update(packed)
        self.records += 1
        self.bytes += len(packed)

    def commit(self) -> tuple:
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.shard, self.records, self.bytes, self.sum.hexdigest()


def _write(folder: str, date: str, file_bytes: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pafs.FileSystem.from_uri(folder)
        done, file, number = [], None, 0
        for batch in rows:
            for shard, key, uri, payload, digest, refers_to in zip(
                    *(c for c in map(_values, batch.columns))):
                if file and (file.shard != shard or file.bytes >= file_bytes):
                    number = number + 1 if file.shard == shard else 0
                    done.append(file.commit())
                    file = None
                if file is None:
                    file = _File(fs, path, shard, number)
                file.write(record(key, uri, payload, digest, date, refers_to))
        if file:
            done.append(file.commit())
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in done], kind) for i, kind in enumerate(
                (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
            ["file", "shard", "records", "bytes", "sha256"])
    return run


def _values(column: pa.Array) -> Iterator:
    return (x.as_py() for x in column)


def write_archive(pages: DataFrame, folder: str, date: str, key_column: str = "page_id",
                  uri_column: str = "url", payload_column: str = "html",
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row into the new folder `folder`, a URI that all
    executors can write to, and return the manifest, which is stored beside
    the files as `_manifest`.

    Of records with equal payloads of at least REVISIT_BYTES bytes the one
    with the largest key is the response, the others revisit it. A null
    payload counts as empty. Rows that repeat a key are all written; if that
    key is the largest of its payload, each of them is a response. `date` is
    the capture time that all records carry.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(
        F.col(batches.quoted(key_column)).cast("long").alias("key"),
        F.col(batches.quoted(uri_column)).cast("string").alias("uri"),
        F.coalesce(F.col(batches.quoted(payload_column)).cast("string"), F.lit(""))
        .cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= REVISIT_BYTES
    heads = (rows.where(large).groupBy("digest")
             .agg(F.max("key").alias("head"), F.min("key").alias("least"))
             .where("least < head").select("digest", "head"))
    # payloads stay where they are while the revisits are found; few revisits
    # then reach them without a shuffle
    revisits = stored(rows.where(large).select("key", "digest").distinct().join(heads, "digest")
                      .where("key < head").select("key", "digest", F.col("head").alias("refers_to")))
    records = (rows.join(revisits, ["key", "digest"], "left")
               .withColumn("shard", F.floor(F.col("key") / KEYS_PER_SHARD))
               .select("shard", "key", "uri", "payload", "digest", "refers_to")
               .repartition("shard").sortWithinPartitions("shard", "key", "uri", "digest"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    manifest = records.mapInArrow(_write(folder, date, file_bytes), _MANIFEST)
    manifest.write.parquet(f"{folder}/_manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/_manifest")


def _members(stream) -> Iterator[bytes]:
    """The contents of the gzip members of a stream, one at a time."""
    data, member, out = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(_CHUNK)):
        out.append(member.decompress(data))
        data = b""
        if member.eof:
            yield b"".join(out)
            data, member, out = member.unused_data, zlib.decompressobj(31), []
    if out:
        raise ValueError("the archive file ends inside a record")


def parse(data: bytes) -> dict:
    """Headers, HTTP headers and payload of one record; `payload` is None for
    a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{hashlib.sha1(block).hexdigest()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"fields": fields, "http": http_fields,
            "payload": payload if fields["WARC-Type"] == "response" else None}


_RECORDS = ("key long, uri string, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long, payload binary")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the files in the manifest of `folder`, one row each.
    Digests are checked; a revisit has its payload's length and digest, but
    no payload."""
    ship_package(spark)
    schema = T.StructType.fromDDL(_RECORDS)

    def rows_of(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([int(r["fields"]["Record-Key"]) for r in found], pa.int64()),
            pa.array([r["fields"].get("WARC-Target-URI") for r in found], pa.string()),
            pa.array([r["fields"]["WARC-Type"] for r in found], pa.string()),
            pa.array([int(r["http"]["Content-Length"]) for r in found], pa.int64()),
            pa.array([r["fields"]["WARC-Payload-Digest"].removeprefix("sha1:")
                      for r in found], pa.string()),
            pa.array([int(r["fields"]["Refers-To-Key"]) if "Refers-To-Key" in r["fields"]
                      else None for r in found], pa.int64()),
            pa.array([r["payload"] for r in found], pa.binary())], schema.names)

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pafs.FileSystem.from_uri(folder)
        for batch in rows:
            for name in batch.column("file").to_pylist():
                found, size = [], 0
                with fs.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for data in _members(stream):
                        one = parse(data)
                        payload = one["payload"]
                        digest = one["fields"]["WARC-Payload-Digest"]
                        if payload is not None and digest != f"sha1:{hashlib.sha1(payload).hexdigest()}":
                            raise ValueError(f"damaged payload in {name}")
                        found.append(one)
                        size += len(data)
                        if size >= batches.SLICE_BYTES:
                            yield rows_of(found)
                            found, size = [], 0
                yield rows_of(found)

    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/_manifest")
    # a set number of tasks: rows of the manifest are so small that Spark would
    # otherwise put all files into one
    tasks = 1 + (manifest.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    return manifest.select("file").repartition(tasks, "file").mapInArrow(read, schema)
