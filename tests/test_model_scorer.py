"""The model scorer runs any classifier inside an iterator pandas UDF."""

from mailgraph.operators import models
from mailgraph.operators import scoring as SC
from mailgraph.plans import streams as P


def _factory():
    # A made-up classifier for the test: label by text length parity.
    def classify(texts):
        assert all(texts), "empty text must never reach the model"
        return [{"label": "LABEL_POS" if len(t) % 2 == 0 else "neg", "score": 0.75}
                for t in texts]
    return classify


def test_model_scorer_skips_empty_text_and_normalizes_labels(spark):
    bodies = spark.createDataFrame(
        [("d1", "ab"), ("d2", "abc"), ("d3", ""), ("d4", None)], "doc_id string, clean_body string")
    got = {r.doc_id: (r.sentiment, r.sentiment_score)
           for r in SC.model_sentiment(bodies, _factory, batch_size=1).collect()}
    assert got == {"d1": ("POSITIVE", 0.75), "d2": ("NEGATIVE", 0.75),
                   "d3": (None, None), "d4": (None, None)}


def test_model_sentiment_query_covers_every_document(spark, odd):
    df = P.model_sentiment(spark, odd, factory=models.keyword_classifier_factory)
    rows = df.collect()
    from mailgraph.plans import feed
    bodies = {r.doc_id: r.clean_body for r in feed.clean_bodies(spark, odd).collect()}
    assert {r.doc_id for r in rows} == set(bodies)
    for r in rows:
        assert r.clean_body == bodies[r.doc_id]
        assert (r.sentiment is None) == (r.clean_body == "")
        assert (r.sentiment_score is None) == (r.sentiment is None)


def test_sentiment_stream_with_live_scorer(spark, odd, tmp_path):
    from functools import partial

    from mailgraph.streaming import sentiment as SS
    from tests.test_streams import _split_feed
    feed_dir = str(tmp_path / "feed")
    _split_feed(odd, feed_dir, 3)
    root = str(tmp_path / "out")
    scorer = partial(SC.scored_with_model, factory=models.keyword_classifier_factory)
    SS.run_sentiment_stream(spark, root, str(tmp_path / "ckpt"), scorer=scorer,
                            feed_path=feed_dir, max_files_per_trigger=1,
                            trigger={"availableNow": True}).awaitTermination()
    emails = SS.read_emails(spark, root)
    from mailgraph.plans import feed
    expected = feed.dedup_emails(spark, odd)
    assert emails.count() == expected.count()
    rows = emails.collect()
    assert all((r.sentiment is None) == (r.clean_body == "") for r in rows)
    assert SS.read_edge_table(spark, root).count() == feed.edge_table(spark, odd).count()
