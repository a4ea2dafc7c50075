"""Feed, scoring and edge queries against independent DuckDB SQL."""

import pytest

from mailgraph.plans import feed as P
from mailgraph.plans import feed_sql as Q
from tests.compare import assert_same_rows, duck

CASES = [
    ("decode_feed", Q.DECODE_FEED_SQL, ()),
    ("feed_quarantine", Q.FEED_QUARANTINE_SQL, ()),
    ("doc_ids", Q.DOC_IDS_SQL, ()),
    ("dedup_emails", Q.DEDUP_EMAILS_SQL, ()),
    ("dedup_by_message_id", Q.DEDUP_BY_MESSAGE_ID_SQL, ()),
    ("typed_emails", Q.TYPED_EMAILS_SQL, ()),
    ("recipient_lists", Q.RECIPIENT_LISTS_SQL, ()),
    ("clean_bodies", Q.CLEAN_BODIES_SQL, ()),
    ("normalize_scores", Q.NORMALIZE_SCORES_SQL, ()),
    ("scored_emails", Q.SCORED_EMAILS_SQL, ("ingested_at",)),
    ("signed_sentiment", Q.SIGNED_SENTIMENT_SQL, ()),
    ("email_edges", Q.EMAIL_EDGES_SQL, ()),
    ("edge_table", Q.EDGE_TABLE_SQL, ()),
    ("email_edges_to_only", Q.EMAIL_EDGES_TO_ONLY_SQL, ()),
    ("lexicon_sentiment", Q.LEXICON_SENTIMENT_SQL, ()),
    ("scorer_agreement", Q.SCORER_AGREEMENT_SQL, ()),
    ("sentiment_distribution", Q.SENTIMENT_DISTRIBUTION_SQL, ()),
    ("sender_sentiment", Q.SENDER_SENTIMENT_SQL, ()),
    ("sentiment_by_month", Q.SENTIMENT_BY_MONTH_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, ignore):
    base = request.getfixturevalue(which)
    df = getattr(P, name)(spark, base)
    assert_same_rows(df, duck(base, sql), ignore=ignore)
