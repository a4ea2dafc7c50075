"""Quoted mail against a plain version that reads bodies line by line."""

from collections import defaultdict

import pytest

from mailgraph.operators import quotations as QM
from mailgraph.operators.threads import base_subject
from mailgraph.plans import feed as FP


def is_marker(line):
    left, found, right = line.lower().partition("original message")
    return bool(found and "-" in left and "-" in right and not (left + right).strip("- \t"))


def pieces_of(body):
    pieces = [[]]
    for line in (body or "").replace("\r\n", "\n").split("\n"):
        if is_marker(line):
            pieces.append([])
        else:
            pieces[-1].append(line)
    return pieces


def quotation(lines):
    while lines and not lines[0].strip():
        lines = lines[1:]
    size = next((i for i, line in enumerate(lines) if not line.strip()), len(lines))
    header = []
    for line in lines[:size]:
        if ":" in line or not header:
            header.append(line)
        else:
            header[-1] += " " + line
    fields = [next((h[len(n):].strip() for h in header if h.lower().startswith(n)), None)
              for n in ("from:", "sent:", "to:", "subject:")]
    return (*fields, "\n".join(lines[size:]).strip())


def check(dedup):
    rows = dedup.select("doc_id", "body", "subject", base_subject("subject").alias("base")).collect()
    archive, quoting = {}, defaultdict(set)
    for r in sorted(rows, key=lambda r: r.doc_id.encode()):
        first, *rest = pieces_of(r.body)
        archive.setdefault((r.base or "", " ".join("\n".join(first).split())), r.doc_id)
        for piece in rest:
            quoting[quotation(piece)].add(r.doc_id)
    subjects = {q[3] for q in quoting}
    spark = dedup.sparkSession
    bases = {r.s: r.b or "" for r in spark.createDataFrame([(s,) for s in subjects] or [("",)], "s string")
             .select("s", base_subject("s").alias("b")).collect()}
    expected = {(*q, len(docs), archive.get((bases[q[3]], " ".join(q[4].split()))) if q[4] else None)
                for q, docs in quoting.items()}
    got = [tuple(r) for r in QM.quoted_mail(dedup).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    return expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stored_mail(spark, request, which):
    check(FP.dedup_emails(spark, request.getfixturevalue(which)))


def test_odd_quotations(spark):
    # made-up mail
    mark = "-----Original Message-----"
    mail = [("1", "Gas", "Buy  it\nnow "), ("2", "Re: Gas", f"ok\r\n {mark} \r\n\r\nFrom: A\r\nSubject: gas\r\n\r\nBuy it now"),
            ("3", None, f"{mark}\nfrom: b\nTo: c,\n d\nTO: e\nsent : x\n \t\nhi\n\nthere\n- - original message --\n\n"),
            ("4", "x", f"{mark}\n{mark}\nSubject:\n\n" + "\n" * 20_000 + "y"), ("5", None, None),
            ("6", "x", f"said {mark}\noriginal message\n--"), ("7", "Re: Gas", f"{mark}\nFrom: A\nSubject: gas\n\nBuy it now\n" * 2)]
    found = check(spark.createDataFrame(mail, "doc_id string, subject string, body string"))
    assert ("A", None, None, "gas", "Buy it now", 2, "1") in found
    assert ("b", None, "c,  d", None, "hi\n\nthere", 1, None) in found
    assert QM.quoted_mail(spark.createDataFrame(mail, "doc_id string, subject string, body string").limit(0)).count() == 0
