"""Property tests: edge partials merge to the same table over any split of
the mail, and component labels do not depend on edge order or direction."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailgraph.operators import edges as E
from mailgraph.operators import graph as G

PEOPLE = ["a@x", "b@x", "c@y", "d@y", "E@z"]
SCHEMA = ("doc_id string, src string, dst string, sent_at timestamp, subject string, "
          "signed_sentiment double")

contact = st.tuples(
    st.sampled_from(PEOPLE), st.sampled_from(PEOPLE),
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1999, 1, 1),
                                      max_value=dt.datetime(2002, 12, 31))),
    st.sampled_from(["", "Re: plan", "FW: plan", None, "ünïcode"]),
    st.floats(min_value=-1, max_value=1, allow_nan=False),
)


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(df):
    return sorted(
        (r.src, r.dst, r.weight, r.first_contact_at, r.last_contact_at, r.sample_subject,
         round(r.sentiment_sum, 9), r.edge_id)
        for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(contact, min_size=1, max_size=25), st.integers(min_value=1, max_value=4))
def test_partials_merge_over_any_split(spark, contacts, n_parts):
    rows = [(f"d{i}", s, d, t, subj, v) for i, (s, d, t, subj, v) in enumerate(contacts)]
    whole = E.edge_table(_rows(spark, rows))
    parts = None
    for k in range(n_parts):
        piece = rows[k::n_parts]
        if not piece:
            continue
        p = E.edge_partials(_rows(spark, piece))
        parts = p if parts is None else parts.unionByName(p)
    merged = E.finish_edges(E.merge_partials(parts))
    assert _table(whole) == _table(merged)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(PEOPLE + ["f@q", "g@q"]),
                          st.sampled_from(PEOPLE + ["f@q", "g@q"])), min_size=1, max_size=12),
       st.randoms())
def test_component_labels_ignore_order_and_direction(spark, pairs, rnd):
    def labels(ps):
        df = spark.createDataFrame([(f"e{i}", s, d, 1) for i, (s, d) in enumerate(ps)],
                                   "edge_id string, src string, dst string, weight int")
        return {r.email: r.community_id for r in G.connected_components(df).collect()}

    shuffled = [(d, s) if rnd.random() < 0.5 else (s, d) for s, d in pairs]
    rnd.shuffle(shuffled)
    first, second = labels(pairs), labels(shuffled)
    assert first == second
    for s, d in pairs:
        assert first[s] == first[d]
    assert all(first[label] == label for label in first.values())
