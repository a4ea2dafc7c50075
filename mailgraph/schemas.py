"""Fixed schemas of the stored and exchanged tables."""

from pyspark.sql import types as T

# The thirteen fields of an email record, in record order.
RECORD_FIELDS = (
    "file_path", "message_id", "sent_at", "sender", "to", "cc", "bcc",
    "subject", "x_folder", "x_origin", "x_filename", "body", "body_length",
)

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RECORD_FIELDS[:-1]]
    + [T.StructField("body_length", T.IntegerType())]
)

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RAW_MESSAGE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("message", T.StringType()),
])

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

EDGE_DOC_SCHEMA = T.StructType([
    T.StructField("edge_id", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("first_contact_at", T.TimestampType()),
    T.StructField("last_contact_at", T.TimestampType()),
    T.StructField("sample_subject", T.StringType()),
    T.StructField("sentiment_sum", T.DoubleType()),
    T.StructField("avg_sentiment", T.DoubleType()),
])

EDGE_COLUMNS = (
    "edge_id", "src", "dst", "weight", "first_contact_at", "last_contact_at",
    "sample_subject", "sentiment_sum", "avg_sentiment",
)

SCORED_EMAIL_COLUMNS = (
    "doc_id", "file_path", "message_id", "sent_at", "sender", "to", "cc", "bcc",
    "subject", "x_folder", "x_origin", "x_filename", "body", "body_length",
    "clean_body", "sentiment", "sentiment_score", "ingested_at",
)

VERTEX_METRICS_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("in_degree", T.LongType()),
    T.StructField("out_degree", T.LongType()),
    T.StructField("total_degree", T.LongType()),
    T.StructField("pagerank", T.DoubleType()),
    T.StructField("community_id", T.StringType()),
    T.StructField("is_internal", T.BooleanType()),
])

VERTEX_METRIC_COLUMNS = (
    "email", "in_degree", "out_degree", "total_degree", "pagerank",
    "community_id", "is_internal",
)


def conform(df, schema: T.StructType):
    """Project `df` onto a fixed schema before writing: columns in schema
    order, cast to the schema's types (unreadable values become null),
    missing columns as nulls, and non-finite doubles as null."""
    from pyspark.sql import functions as F

    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


SCORED_EMAIL_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType())]
    + [T.StructField(f.name, T.TimestampType() if f.name == "sent_at" else f.dataType)
       for f in RECORD_SCHEMA.fields]
    + [T.StructField("clean_body", T.StringType()), T.StructField("sentiment", T.StringType()),
       T.StructField("sentiment_score", T.DoubleType()),
       T.StructField("ingested_at", T.TimestampType())])


EDGE_TABLE_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType() if f.name == "weight" else f.dataType)
    for f in EDGE_DOC_SCHEMA.fields])


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, t) for name, t in types.items()])


_TEXT, _LONG = T.StringType(), T.LongType()
_NUMBERS = T.ArrayType(T.IntegerType())

# Tables of a store, each written with this schema on every run.
STORE_SCHEMAS = {
    "emails": SCORED_EMAIL_SCHEMA,
    "edges": EDGE_TABLE_SCHEMA,
    "edge_quarantine": EDGE_DOC_SCHEMA,
    "vertex_metrics": VERTEX_METRICS_SCHEMA,
    "communities": T.StructType([
        T.StructField("community_id", T.StringType()), T.StructField("member_count", T.LongType()),
        T.StructField("internal_member_count", T.LongType()), T.StructField("max_pagerank", T.DoubleType()),
        T.StructField("all_internal", T.BooleanType())]),
    "graph_stats": T.StructType([
        T.StructField("total_edges", T.LongType()), T.StructField("total_vertices", T.LongType()),
        T.StructField("total_communities", T.LongType()),
        T.StructField("last_computed_at", T.TimestampType())]),
    "mail_copies": _columns(doc_id=_TEXT, mail_id=_TEXT),
    "people": _columns(address=_TEXT, person_id=_TEXT),
    "person_edges": _columns(src=_TEXT, dst=_TEXT, weight=_LONG),
    "search_postings": _columns(word=_TEXT, segment=_LONG, mail=_NUMBERS, times=_NUMBERS, n_words=_NUMBERS),
    "search_mail": _columns(segment=_LONG, mail=T.IntegerType(), doc_id=_TEXT),
    "search_words": _columns(word=_TEXT, n_emails=_LONG),
    "search_size": _columns(n_emails=_LONG, n_words=_LONG),
}
