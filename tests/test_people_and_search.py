"""Copies of mail, merged people and full-text search."""

import pytest
from pyspark.sql import functions as F

from mailgraph.operators import copies as CP
from mailgraph.operators import edges as E
from mailgraph.operators import people as PP
from mailgraph.operators import search as SE
from mailgraph.plans import feed as FP
from mailgraph.plans import streams
from mailgraph.plans import streams_sql as Q
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [("mail_copies", Q.MAILS_COUNTED_ONCE_SQL),
                                      ("merged_people", Q.MERGED_PEOPLE_SQL),
                                      ("mail_search", Q.MAIL_SEARCH_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(streams, name)(spark, base), duck(base, sql))


def test_storing_mail_again_changes_no_weight(spark, odd):
    emails = FP.scored_signed(spark, odd).where("sent_at IS NOT NULL AND body RLIKE '[a-z]'")
    again = emails.withColumn("doc_id", F.concat(F.lit("~"), "doc_id"))
    once, twice = (E.edge_table(CP.contacts_of_mails(e, CP.mail_ids(e)))
                   for e in (emails, emails.union(again)))
    assert not once.isEmpty()
    assert_same_rows(once, twice.toPandas())


def test_an_address_belongs_to_the_mailbox_with_most_of_its_sent_files(spark):
    # made-up mail: b writes from two mailboxes, c as often from one as the other
    sent = [("x/sent/1", "A@m"), ("x/sent/2", " b@m"), ("y/sent_items/1", "b@m"), ("y/_sent_mail/2", "b@m"),
            ("y/_sent_mail/2", "b@m"), ("x/sent/3", "c@m"), ("y/sent/3", "c@m"), ("y/inbox/4", "d@m"),
            ("sent/5", "e@m"), ("y/sent/6", "nobody"), (None, "f@m"), ("z/sent/7", None)]
    owners = PP.mailbox_people(spark.createDataFrame(sent, "file_path string, sender string"))
    assert {tuple(r) for r in owners.collect()} == {("a@m", "a@m"), ("c@m", "a@m"), ("b@m", "b@m")}


def test_search_of_nothing(spark):
    mail = spark.createDataFrame([("1", None, "Gas, GAS!"), ("2", "…", None)],
                                 "doc_id string, subject string, body string")
    found = SE.search(SE.search_index(mail), ["gas", "gas", "??", "oil"]).collect()
    assert [(r.search, r.rank, r.doc_id) for r in found] == [("gas", 1, "1")]
    assert SE.search(SE.search_index(mail.limit(0)), ["gas"]).count() == 0


def test_a_frequent_word_takes_few_rows_of_the_index(spark):
    # made-up mail: all hold one word, and equal scores are ranked by id
    mail = spark.range(3000).selectExpr("format_string('%04d', 2999 - id) AS doc_id", "'gas' AS subject",
                                        "concat('w', id % 7) AS body").repartition(3)
    index = SE.search_index(mail)
    rows = index["search_postings"].where("word = 'gas'").collect()
    assert len(rows) <= 3 and sum(len(r.mail) for r in rows) == 3000
    # as in an archive so large that mail times words passes 32 bits
    index["search_size"] = spark.createDataFrame([(2_000_000_000, 4_000_000_000)], "n_emails long, n_words long")
    found = SE.search(index, ["gas"], n=5).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(i + 1, f"{i:04d}") for i in range(5)]
