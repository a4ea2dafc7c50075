"""The record feed: decoding, quarantine, and stream readers.

A feed row carries its position (topic, partition, offset), the arrival
time, the key (file path) and a JSON value holding one email record.
Decoding uses the fixed thirteen-field record schema; values that are not
JSON objects (cut off, not JSON, arrays, bare strings) are set aside in a
quarantine table instead of turning into rows of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailgraph.schemas import FEED_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

POSITION = ("topic", "partition", "offset")

# The record schema plus a column that receives the raw text of any value
# the parser could not read in full.
_CORRUPT = "_unparsed"
_STRICT = {"allowSingleQuotes": "false"}
_PARSE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])


def is_json_object(value) -> F.Column:
    """True when the text is one JSON object and nothing else."""
    v = F.col(value) if isinstance(value, str) else value
    strict = F.from_json(v, f"{_CORRUPT} string", {**_STRICT, "columnNameOfCorruptRecord": _CORRUPT})
    return (F.json_object_keys(v).isNotNull() & _is_one_value(v)
            & strict.isNotNull() & strict[_CORRUPT].isNull())


def _is_one_value(v) -> F.Column:
    """False when more text follows the first JSON value, which the JSON
    functions pass over."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False))


def decode_feed(feed: DataFrame, carry=()) -> DataFrame:
    """Decoded records with feed position, arrival time and the feed columns
    named in `carry`.

    A field that is missing, JSON null or (for body_length) not a JSON
    integer is null on its own; the other fields are kept.

    Each value is parsed once. The parsed record is produced by a generator
    (`inline` of a one-element array), which keeps later filters, such as
    the document-id check, from being pushed below the parse and
    re-parsing the value per field. Only values the parser flags (a field
    of the wrong type, or not an object at all) get the separate
    JSON-object check.
    """
    rec = F.from_json(F.col("value"), _PARSE_SCHEMA,
                      {**_STRICT, "columnNameOfCorruptRecord": _CORRUPT})
    parsed = feed.select(*POSITION, "arrived_at", *carry, "value",
                         F.inline(F.array(F.struct(rec.alias("r")))))
    r = F.col("r")
    is_object = (r.isNotNull() & _is_one_value(F.col("value"))
                 & (r[_CORRUPT].isNull() | is_json_object("value")))
    return (parsed.where(is_object)
            .select(*POSITION, "arrived_at", *carry, *[r[f].alias(f) for f in RECORD_FIELDS]))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows whose value is not a JSON object, copied unchanged."""
    return (feed.where(~F.coalesce(is_json_object("value"), F.lit(False)))
            .select(*POSITION, "arrived_at", "key", "value"))


def kafka_options(bootstrap_servers: str, topic: str,
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None,
                  security_protocol: str | None = None,
                  sasl_mechanism: str | None = None,
                  sasl_jaas_config: str | None = None) -> dict:
    """Options for the Kafka source; credentials come only from the caller."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    if sasl_mechanism:
        opts["kafka.sasl.mechanism"] = sasl_mechanism
    if sasl_jaas_config:
        opts["kafka.sasl.jaas.config"] = sasl_jaas_config
    return opts


def read_feed_stream(spark: SparkSession, source: str = "files",
                     path: str | None = None,
                     max_files_per_trigger: int | None = None,
                     kafka: dict | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with the feed schema.

    source='kafka' reads a topic (options from `kafka_options`) and maps
    Kafka's columns onto the feed schema; source='files' reads parquet feed
    files from a folder (optionally only names matching `file_glob`), at
    most `max_files_per_trigger` per micro-batch.
    """
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**(kafka or {})).load()
        return raw.select(
            F.col("topic"), F.col("partition"), F.col("offset"),
            F.col("timestamp").alias("arrived_at"),
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
