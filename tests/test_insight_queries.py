"""Dashboard read queries against independent DuckDB SQL."""

import pytest

from mailgraph.plans import insights as P
from mailgraph.plans import insights_sql as Q
from tests.compare import assert_same_rows, duck

CASES = [
    ("address_names", Q.ADDRESS_NAMES_SQL, ()),
    ("display_names", Q.DISPLAY_NAMES_SQL, ()),
    ("folder_names", Q.FOLDER_NAMES_SQL, ()),
    ("sender_names", Q.SENDER_NAMES_SQL, ()),
    ("email_name_map", Q.EMAIL_NAME_MAP_SQL, ()),
    ("people_labels", Q.PEOPLE_LABELS_SQL, ()),
    ("relations_table", Q.RELATIONS_TABLE_SQL, ()),
    ("people_table", Q.PEOPLE_TABLE_SQL, ()),
    ("recent_emails", Q.RECENT_EMAILS_SQL, ("ingested_at",)),
    ("latest_sent", Q.LATEST_SENT_SQL, ()),
    ("recent_mail_list", Q.RECENT_MAIL_LIST_SQL, ("ingested_text",)),
    ("traffic_by_scope", Q.TRAFFIC_BY_SCOPE_SQL, ()),
    ("pair_matrix", Q.PAIR_MATRIX_SQL, ()),
    ("pair_emails", Q.PAIR_EMAILS_SQL, ("ingested_at",)),
    ("pair_summary", Q.PAIR_SUMMARY_SQL, ()),
    ("pair_topics", Q.PAIR_TOPICS_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql, ignore):
    base = request.getfixturevalue(which)
    df = getattr(P, name)(spark, base)
    assert_same_rows(df, duck(base, sql), ignore=ignore, rel=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_approx_degrees_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base, Q.EXACT_DEGREES_SQL).set_index("email")
    got = P.approx_degrees(spark, base).toPandas().set_index("email")
    assert set(got.index) == set(exact.index)
    n_ok = 0
    for email, row in exact.iterrows():
        ok_row = True
        for col in ("est_out", "est_in"):
            true, est = int(row[col]), int(got.loc[email, col])
            if true == 0:
                assert est == 0
                continue
            err = abs(est - true) / true
            assert err <= 0.30
            ok_row &= err <= 0.10
        n_ok += ok_row
    assert n_ok >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd", "sf01"])
def test_approx_top_subjects_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base, Q.EXACT_SUBJECT_COUNTS_SQL)
    n_total = int(exact["n"].sum())
    counts = dict(zip(exact["subject"], exact["n"]))
    got = P.approx_top_subjects(spark, base).toPandas()
    assert len(got) <= 20
    for s, est in zip(got["subject"], got["est_count"]):
        assert abs(int(est) - int(counts[s])) <= 0.001 * n_total
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    must = {s for s, c in counts.items() if c > kth + 0.002 * n_total}
    assert must <= set(got["subject"])


def test_bounded_heavy_hitters_with_small_capacity(spark):
    from collections import Counter

    from mailgraph.operators.rankings import approx_top_subjects
    # Made-up subjects with a skewed frequency: subject i appears ~1/(i+1) as often.
    subjects = [f"topic {i}" for i in range(60) for _ in range(600 // (i + 1))]
    subjects += ["", None, "  padded  "] * 5
    df = spark.createDataFrame([(s,) for s in subjects], "subject string").repartition(4)
    capacity = 10
    got = {r.subject: r.est_count for r in approx_top_subjects(df, k=5, capacity=capacity).collect()}
    exact = Counter("(无主题)" if s in ("", None) else s.strip() for s in subjects)
    n = len(subjects)
    for s, est in got.items():
        assert 0 <= exact[s] - est <= n / (capacity + 1)
    assert {"topic 0", "topic 1"} <= set(got)


def test_approx_degrees_large_cardinality(spark):
    from pyspark.sql import functions as F

    from mailgraph.operators.graph import approx_degrees
    hub = spark.range(20000).select(F.lit("hub@x").alias("src"),
                                    F.concat(F.lit("p"), F.col("id").cast("string"), F.lit("@y")).alias("dst"))
    small = spark.createDataFrame([("a@x", "b@y"), ("a@x", "b@y"), ("a@x", "c@y")], "src string, dst string")
    got = {r.email: (r.est_out, r.est_in) for r in approx_degrees(hub.unionByName(small)).collect()}
    assert abs(got["hub@x"][0] - 20000) <= 0.1 * 20000
    assert got["a@x"] == (2, 0)
    assert got["p17@y"] == (0, 1)
