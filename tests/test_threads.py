"""Threads and reply times against plain versions on the same mail."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from mailgraph.operators import threads as TH
from mailgraph.plans import feed as P


def slow_threads(mail):
    """doc_id -> thread_id, from keys that grow together one email at a time."""
    groups, of_key = {}, {}
    for m in mail:
        people = set(m.recipients) | ({m.sender} if "@" in (m.sender or "") else set())
        keys = {(m.subject, p) for p in people} if m.subject else set()
        docs = {m.doc_id}
        for old in {of_key[k] for k in keys if k in of_key}:
            docs |= groups[old][0]
            keys |= groups[old][1]
            del groups[old]
        groups[m.doc_id] = docs, keys
        of_key.update(dict.fromkeys(keys, m.doc_id))
    return {d: min(docs, key=str.encode) for docs, _ in groups.values() for d in docs}


def check(spark, mail, parts=None):
    rows = mail.collect()
    thread = slow_threads(rows)
    members = defaultdict(list)
    for m in rows:
        members[thread[m.doc_id]].append(m)
    expected = set()
    for t, group in members.items():
        group.sort(key=lambda m: (m.sent_at is None, m.sent_at or datetime.min, m.doc_id.encode()))
        expected |= {(m.doc_id, t, len(group), i) for i, m in enumerate(group, 1)}
    assert set(map(tuple, TH.mail_threads(mail, parts).collect())) == expected

    received, delays, answered = defaultdict(int), defaultdict(list), defaultdict(set)
    for group in members.values():
        group = [m for m in group if m.sent_at and "@" in (m.sender or "")]
        for m in group:
            for r in set(m.recipients) - {m.sender}:
                received[r] += 1
            earlier = [(e.sent_at, e.doc_id.encode(), e.doc_id) for e in group
                       if e.sent_at < m.sent_at and e.sender != m.sender
                       and m.sender in e.recipients and e.sender in m.recipients]
            if earlier:
                at, _, doc = max(earlier)
                delays[m.sender].append((m.sent_at - at).total_seconds())
                answered[m.sender].add(doc)
    assert {r.email: tuple(r)[1:] for r in TH.reply_times(mail, parts).collect()} == {
        p: (n, len(delays[p]), len(answered[p]), statistics.median(delays[p]) if delays[p] else None)
        for p, n in received.items()}
    return delays


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_threads_and_replies_of_stored_mail(spark, request, which):
    check(spark, TH.thread_mail(P.dedup_emails(spark, request.getfixturevalue(which))))


def test_hot_threads_ties_and_missing_values(spark):
    """Two people share most of the mail under one subject, in few distinct seconds."""
    draw, start, rows = random.Random(3), datetime(2001, 1, 1), []
    people = ["a@x", "b@x", "c@x", "d@x", "e@x", None, "nobody"]
    for i in range(600):
        hot = i % 3 > 0
        rows.append((f"m{draw.randrange(10 ** 6)}-{i}", "plan" if hot else draw.choice(["", None, "lunch", "x"]),
                     None if i % 40 == 0 else start + timedelta(seconds=draw.randrange(90)),
                     draw.choice(people[:2] if hot else people),
                     draw.sample(people[:2] if hot else people[:5], draw.randrange(3) if not hot else 2)))
    mail = spark.createDataFrame(
        rows, "doc_id string, subject string, sent_at timestamp, sender string, recipients array<string>")
    assert len(check(spark, mail, parts=7)["a@x"]) > 100
    assert TH.mail_threads(mail.limit(0)).count() == TH.reply_times(mail.limit(0)).count() == 0


def test_base_subject(spark):
    subjects = ["Re: FW:  re:Plan\t B ", "fwd:fw:", "regarding", None, "RE : x", "re: re"]
    rows = spark.createDataFrame([(s,) for s in subjects], "s string").select(TH.base_subject("s")).collect()
    assert [r[0] for r in rows] == ["plan b", "", "regarding", None, "re : x", "re"]
