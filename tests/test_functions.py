"""Column functions and small operators on hand-built edge-case rows."""

import math

import pytest
from pyspark.sql import functions as F

from mailgraph.functions import ids, sentiment, text
from mailgraph.operators import edges as E
from mailgraph.operators import scoring as SC


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("value,lower,expected", [
    ("A@x.com ; b@y.com,\n c ,, ", True, ["a@x.com", "b@y.com"]),
    ("A@x.com ; b@y.com,\n c ,, ", False, ["A@x.com", "b@y.com", "c"]),
    ("Last, First </O=CORP/CN=X>, z@q.org;", True, ["z@q.org"]),
    (None, True, []),
])
def test_split_addresses(spark, value, lower, expected):
    got = one(spark, value, lambda c: text.split_addresses(c, lower=lower, require_at=lower))
    assert got == expected


def test_recipients_distinct_sorted_case_insensitive(spark):
    df = spark.createDataFrame([("B@x, a@x", "b@x;A@X", None)], "t string, c string, b string")
    assert df.select(text.recipients("t", "c", "b").alias("r")).first().r == ["a@x", "b@x"]


@pytest.mark.parametrize("body,expected", [
    ("hi\n> q\nFrom: x\nok", "hi ok"),
    ("a ******x\ny****** b", "a b"),
    ("x\r\n----- Original Message -----\r\nTo: y\r\nSubject: s\r\nend", "x end"),
    ("keep From: inline\n from: indented stays", "keep From: inline from: indented stays"),
    (None, ""),
    ("z" * 5000, "z" * 4000),
    ("  spaced　out \t", "spaced out"),
])
def test_clean_body(spark, body, expected):
    got = one(spark, body, text.clean_body)
    assert got == expected
    assert "  " not in got and got == got.strip()


def test_clean_body_keeps_a_space_at_the_cut(spark):
    got = one(spark, "a" * 3999 + " bcd", text.clean_body)
    assert got == "a" * 3999 + " "


@pytest.mark.parametrize("path,expected", [
    ("\\X\\Allen, Phillip K.\\'Sent Mail", "Phillip K. Allen"),
    ("\\Olsen, Mara (Non-Privileged)\\Olsen, Mara\\Sent Items", "Mara Olsen"),
    ("/sent", None),
    ("\\Mail, Box\\Inbox", None),
    (None, None),
])
def test_name_from_folder(spark, path, expected):
    assert one(spark, path, text.name_from_folder) == expected


@pytest.mark.parametrize("email,expected", [
    ("jeff.dasovich@x", "Jeff Dasovich"),
    ("mara.olsen.1145@x", "Mara Olsen 1145"),
    ("o2b@x", "O2B"),
    ("o'neil_j2smith@x", "O'Neil J2Smith"),
    ("", "Unknown"),
    ("@x", "Unknown"),
])
def test_name_from_address(spark, email, expected):
    assert one(spark, email, text.name_from_address) == expected


@pytest.mark.parametrize("item,name,address", [
    ('"Doe" <J.Doe@X.org>', "Doe", "j.doe@x.org"),
    ("First </O=CORP/CN=X>", "First", "/o=corp/cn=x"),
    ("Plain@Addr.COM", "", "plain@addr.com"),
    ("<a@b>", "", "a@b"),
])
def test_address_parts(spark, item, name, address):
    r = one(spark, item, text.address_parts)
    assert (r.name, r.address) == (name, address)


@pytest.mark.parametrize("label,expected", [
    ("LABEL_POS", "POSITIVE"), ("neg", "NEGATIVE"), (" positive ", "POSITIVE"),
    ("LABEL_NEU", "NEGATIVE"), (None, None),
])
def test_normalize_label(spark, label, expected):
    assert one(spark, label, sentiment.normalize_label) == expected


def test_signed_sentiment_never_negative_zero(spark):
    df = spark.createDataFrame(
        [("POSITIVE", 0.9), ("NEGATIVE", 0.9), (None, None), ("NEGATIVE", 0.0)],
        "s string, v double")
    got = [r.x for r in df.select(sentiment.signed("s", "v").alias("x")).collect()]
    assert got == [0.9, -0.9, 0.0, 0.0]
    assert all(math.copysign(1, x) == 1 for x in got if x == 0)


def test_doc_id_and_edge_id(spark):
    df = spark.createDataFrame([("", "f"), (None, "g"), ("m", "h"), (" ", "k")],
                               "message_id string, file_path string")
    assert [r.d for r in df.select(ids.doc_id().alias("d")).collect()] == ["f", "g", "m", " "]
    e = spark.createDataFrame([("a", "b")], "s string, d string")
    assert e.select(ids.edge_id("s", "d").alias("x")).first().x == "8e4350bbfbeaae12c71013d7e16e6603"


def test_edges_from_one_mail(spark):
    df = spark.createDataFrame(
        [("d1", "A@x", "a@x,b@y", "b@y", "", None, "s", 0.5)],
        "doc_id string, sender string, to string, cc string, bcc string, sent_at timestamp, "
        "subject string, signed_sentiment double")
    rows = E.email_edges(df).collect()
    assert [(r.src, r.dst) for r in rows] == [("a@x", "b@y")]


def test_edge_merge_of_partials_is_split_invariant(spark):
    rows = [("d1", "a@x", "b@y", None, "first", 0.9), ("d2", "a@x", "b@y", None, "", -0.5)]
    schema = ("doc_id string, src string, dst string, sent_at timestamp, subject string, "
              "signed_sentiment double")
    whole = E.edge_table(spark.createDataFrame(rows, schema)).first()
    parts = E.edge_partials(spark.createDataFrame(rows[:1], schema)).unionByName(
        E.edge_partials(spark.createDataFrame(rows[1:], schema)))
    merged = E.finish_edges(E.merge_partials(parts)).first()
    for r in (whole, merged):
        assert r.weight == 2 and r.sample_subject == "first"
        assert r.sentiment_sum == pytest.approx(0.4) and r.avg_sentiment == pytest.approx(0.2)


def test_lexicon_counts_words_of_both_polarities_once_per_row(spark):
    bodies = spark.createDataFrame(
        [("d1", "Good good bad, issue!"), ("d2", "nothing here"), ("d3", "")],
        "doc_id string, clean_body string")
    lex = spark.createDataFrame(
        [("good", "positive"), (" Good", "positive"), ("bad", "negative"), ("issue", "negative"),
         ("issue", "positive")], "word string, polarity string")
    got = {r.doc_id: r for r in SC.lexicon_sentiment(bodies, lex).collect()}
    assert (got["d1"].pos_hits, got["d1"].neg_hits) == (3, 2)
    assert got["d1"].sentiment == "POSITIVE" and got["d1"].sentiment_score == pytest.approx(0.6)
    assert got["d2"].sentiment is None and got["d2"].sentiment_score is None
    assert (got["d3"].pos_hits, got["d3"].neg_hits) == (0, 0)


def test_labels_without_a_finite_score_stay(spark):
    emails = spark.createDataFrame(
        [("d1", "body"), ("d2", "body"), ("d3", "")], "doc_id string, body string")
    for c in ("file_path", "message_id", "sent_at", "sender", "to", "cc", "bcc", "subject",
              "x_folder", "x_origin", "x_filename"):
        emails = emails.withColumn(c, F.lit(None).cast("string"))
    emails = emails.withColumn("body_length", F.lit(4))
    scores = spark.createDataFrame(
        [("d1", "m", "POSITIVE", float("nan")), ("d2", "m", "neg", 0.7), ("d3", "m", "POSITIVE", 0.9)],
        "doc_key string, model string, label string, score double"
    ).withColumn("scored_at", F.current_timestamp())
    got = {r.doc_id: (r.sentiment, r.sentiment_score) for r in
           SC.scored_emails(emails, SC.normalize_scores(scores), model="m").collect()}
    assert got == {"d1": ("POSITIVE", None), "d2": ("NEGATIVE", 0.7), "d3": (None, None)}


def test_conform_casts_orders_and_nulls_non_finite(spark):
    from pyspark.sql import types as T

    from mailgraph.schemas import conform
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("x", T.DoubleType()),
                           T.StructField("missing", T.StringType())])
    df = spark.createDataFrame([(float("nan"), "7"), (float("inf"), "bad"), (1.5, "2")],
                               "x double, a string")
    got = [tuple(r) for r in conform(df, schema).collect()]
    assert got == [(7, None, None), (None, None, None), (2, 1.5, None)]


def test_a_new_checkpoint_never_skips_records():
    from mailgraph.sources.feed import kafka_options
    from mailgraph.streaming import logs as L
    options = kafka_options("b:9092", "t", starting_offsets="latest")
    assert L.from_earliest(options) == {**options, "startingOffsets": "earliest"}


def test_trim_takes_linear_time(spark):
    from mailgraph.functions.text import strip_ws
    inner = "a" + " " * 1_000_000 + "b"
    df = spark.createDataFrame([(f"\u3000\xa0 {inner}\u2003\n",)], "s string")
    assert df.select(strip_ws("s")).first()[0] == inner


def test_times_do_not_depend_on_the_session(spark):
    from mailgraph.functions.dates import iso_millis, record_time
    df = spark.createDataFrame([("2001-04-01 07:30:00 UTC",), ("2001-04-01 07:30:00",), (None,)], "s string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows = df.select(iso_millis(record_time("s"))).collect()
            assert [r[0] for r in rows] == ["2001-04-01T07:30:00.000+0000", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_whole_json_objects_are_decoded(spark):
    from mailgraph.schemas import FEED_SCHEMA
    from mailgraph.sources.feed import decode_feed, feed_quarantine
    values = ['{"message_id":"m"}', "{'message_id':'m'}", '{"message_id":"m"} junk',
              '{"message_id":"m"},{}', '[{"message_id":"m"}]', '{"message_id":"m"', '{"body_length":"7"}']
    feed = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], FEED_SCHEMA)
    assert {r.offset for r in decode_feed(feed).collect()} == {0, 6}
    assert {r.offset for r in feed_quarantine(feed).collect()} == {1, 2, 3, 4, 5}


def test_a_banner_stays_within_its_line(spark):
    from mailgraph.functions.text import clean_body
    df = spark.createDataFrame([("--\noriginal message\n-- tail stays",), ("-- Original Message --\nx",)], "s string")
    assert [r[0] for r in df.select(clean_body("s")).collect()] == ["-- original message -- tail stays", "x"]


def test_kafka_options():
    from mailgraph.sources.feed import kafka_options
    plain = kafka_options("broker:9092", "mail.records")
    assert plain == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "mail.records",
                     "startingOffsets": "earliest", "failOnDataLoss": "true"}
    # Made-up credentials for the test.
    secure = kafka_options("b:9093", "t", starting_offsets="latest", max_offsets_per_trigger=200,
                           security_protocol="SASL_SSL", sasl_mechanism="PLAIN",
                           sasl_jaas_config="org.example.Login required username='u' password='p';")
    assert secure["maxOffsetsPerTrigger"] == "200"
    assert secure["startingOffsets"] == "latest"
    assert secure["kafka.security.protocol"] == "SASL_SSL"
    assert secure["kafka.sasl.mechanism"] == "PLAIN"
    assert "kafka.sasl.jaas.config" in secure
