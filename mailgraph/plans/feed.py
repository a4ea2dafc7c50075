"""Queries over the record feed and the scorer output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailgraph.config import PRIMARY_MODEL, use_utc
from mailgraph.operators import edges as E
from mailgraph.operators import quotations as QM
from mailgraph.operators import records as R
from mailgraph.operators import scoring as SC
from mailgraph.operators import threads as TH
from mailgraph.sources import feed as FD
from mailgraph.sources import tables as TB


def _feed(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return TB.read_table(spark, base, TB.MAIL_FEED)


def decode_feed(spark: SparkSession, base: str) -> DataFrame:
    return FD.decode_feed(_feed(spark, base))


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return FD.feed_quarantine(_feed(spark, base))


def dedup_emails(spark: SparkSession, base: str) -> DataFrame:
    return R.dedup_emails(decode_feed(spark, base))


def normalize_scores(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return SC.normalize_scores(TB.read_table(spark, base, TB.MODEL_SCORES))


def scored_emails(spark: SparkSession, base: str) -> DataFrame:
    scores = SC.normalize_scores(TB.read_table(spark, base, TB.MODEL_SCORES), model=PRIMARY_MODEL)
    return SC.scored_emails(dedup_emails(spark, base), scores, model=PRIMARY_MODEL)


def scored_signed(spark: SparkSession, base: str) -> DataFrame:
    return SC.with_signed_sentiment(scored_emails(spark, base))


def email_edges(spark: SparkSession, base: str) -> DataFrame:
    return E.email_edges(scored_signed(spark, base))


def doc_ids(spark: SparkSession, base: str) -> DataFrame:
    return R.doc_ids(decode_feed(spark, base))


def dedup_by_message_id(spark: SparkSession, base: str) -> DataFrame:
    return R.dedup_by_message_id(decode_feed(spark, base))


def typed_emails(spark: SparkSession, base: str) -> DataFrame:
    return R.typed_emails(dedup_emails(spark, base))


def recipient_lists(spark: SparkSession, base: str) -> DataFrame:
    return R.recipient_lists(dedup_emails(spark, base))


def clean_bodies(spark: SparkSession, base: str) -> DataFrame:
    return R.clean_bodies(dedup_emails(spark, base))


def signed_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return SC.signed_sentiment(scored_emails(spark, base))


def email_edges_to_only(spark: SparkSession, base: str) -> DataFrame:
    return E.email_edges_to_only(dedup_by_message_id(spark, base))


def edge_table(spark: SparkSession, base: str) -> DataFrame:
    return E.edge_table(email_edges(spark, base))


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return SC.lexicon_sentiment(clean_bodies(spark, base), TB.lexicon(spark, base))


def scorer_agreement(spark: SparkSession, base: str) -> DataFrame:
    return SC.scorer_agreement(normalize_scores(spark, base))


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    return SC.sentiment_distribution(scored_emails(spark, base))


def sender_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return SC.sender_sentiment(scored_emails(spark, base))


def sentiment_by_month(spark: SparkSession, base: str) -> DataFrame:
    return SC.sentiment_by_month(scored_emails(spark, base))


def mail_threads(spark: SparkSession, base: str) -> DataFrame:
    return TH.mail_threads(TH.thread_mail(dedup_emails(spark, base)))


def reply_times(spark: SparkSession, base: str) -> DataFrame:
    return TH.reply_times(TH.thread_mail(dedup_emails(spark, base)))


def quoted_mail(spark: SparkSession, base: str) -> DataFrame:
    return QM.quoted_mail(dedup_emails(spark, base))
