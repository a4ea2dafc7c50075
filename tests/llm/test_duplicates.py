import hashlib
import random
import re

from mailgraph.llm.components import components
from mailgraph.llm.near_duplicates import near_duplicates
from mailgraph.llm.repeated_text import MIN_BYTES, without_repeats
from tests.llm.conftest import prose

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in texts}


def near_copies():
    draw, texts = random.Random(5), {}
    for base in range(6):
        words = prose(base, 120).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randrange(8)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(10 ** 6)}"
            texts[len(texts)] = " ".join(copy)
    return texts


def test_groups_equal_brute_force(spark):
    texts = near_copies() | {100: None, 101: "", 102: "a b", 103: "A  b"}
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()}
    assert got == expected_groups(texts)


def test_clusters_of_many_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("mailgraph.llm.near_duplicates.BLOCK", 5)
    monkeypatch.setattr("mailgraph.llm.near_duplicates.STREAM", 7)
    texts = near_copies()
    rows = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows.collect()} == expected_groups(texts)


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == 0 and group[1] == 1 and group[5] == group[6] == 4
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100 + i, 200) for i in range(50)]
    got = dict(map(tuple, components(spark.createDataFrame(path + star, "a long, b long")).collect()))
    assert {got[i] for i in range(41)} == {0}
    assert {got[i] for i in [*range(100, 150), 200]} == {100}


def expected_cut(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - MIN_BYTES + 1):
            string = data[p:p + MIN_BYTES]
            if string in seen:
                gone[p:p + MIN_BYTES] = b"\1" * MIN_BYTES
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


def test_repeats_equal_brute_force(spark):
    shared = [prose(90, 40), prose(91, 18), "ß" * 70, "ab" * 90]
    draw, texts = random.Random(3), {0: None, 1: "", 2: "x" * 99}
    for i in range(3, 60):
        parts = [prose(i, draw.randrange(1, 60)) for _ in range(3)]
        parts.insert(draw.randrange(3), draw.choice(shared))
        parts.insert(draw.randrange(3), draw.choice(shared)[draw.randrange(20):])
        texts[i] = draw.choice([" ", ""]).join(parts)
    texts[60] = texts[30]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in without_repeats(docs).collect()}
    assert got == expected_cut(texts)


def test_repeats_in_odd_rows_and_no_rows(odd_docs, no_docs):
    rows = without_repeats(odd_docs)
    assert set(odd_docs.columns) <= set(rows.columns)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows.collect()}
    assert got == expected_cut(texts) and rows.count() == odd_docs.count()
    assert without_repeats(no_docs).count() == 0
