import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailgraph.llm import hard_negatives, phrases, toxicity
from tests.llm.conftest import prose
from tests.llm.test_duplicates import UPPER


# --- toxic passages -----------------------------------------------------------

def slow_segments(scores):
    """Maximal-scoring segments by their definition: the best segment (of equal
    ones the shortest), then the same to its left and right."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores))
                for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return slow_segments(scores[:a]) + [(a, b, total)] + [
        (b + x, b + y, s) for x, y, s in slow_segments(scores[b:])]


def test_segments_equal_their_definition():
    draw = random.Random(1)
    for _ in range(300):
        row = [draw.choice([None, None, None, 2, 3, 7, 11]) for _ in range(draw.randrange(25))]
        places = [i for i, s in enumerate(row) if s]
        got = toxicity.segments(places, [row[i] for i in places], -2)
        expected = slow_segments([s or -2 for s in row])
        assert sorted(s for *_, s in got) == sorted(s for *_, s in expected)


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts; the toxic ones hold made-up insults, each with its own ending."""
    draw, rows = random.Random(4), []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 5 == 0:
            for _ in range(6):
                ending = "".join(draw.choices("aeiou", k=3))
                words.insert(draw.randrange(20, 40), "grobnik" + ending)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_and_passages(spark, insults):
    train = insults.where("doc_id % 3 <> 0")
    model = toxicity.train(train, train)
    rows = toxicity.scored(insults.where("doc_id % 3 = 0"), model).collect()
    assert all((r.score >= toxicity.CUT) == bool(r.toxic) for r in rows)
    for r in rows:
        assert bool(r.passages) == bool(r.toxic)
        for p in r.passages:
            found = r.text[p.start:p.end]
            assert found.startswith("grobnik") and " " not in found.rpartition("grobnik")[2]
    # a lexicon in parts gives the same
    split = toxicity.train(train, train, part_entries=20)
    assert split.lexicon.parts > 1
    again = toxicity.scored(insults.where("doc_id % 3 = 0"), split).collect()
    assert sorted((r.doc_id, round(r.score, 9), r.passages) for r in again) == sorted(
        (r.doc_id, round(r.score, 9), r.passages) for r in rows)


def test_toxicity_of_odd_rows_and_no_labels(insults, odd_docs, no_docs):
    model = toxicity.train(insults, insults)
    rows = toxicity.scored(odd_docs, model)
    assert rows.count() == odd_docs.count() and rows.columns.count("score") == 1
    assert rows.where("score IS NULL OR score >= 0.7 OR size(passages) > 0").count() == 0
    nothing = toxicity.train(no_docs, insults.limit(0))
    assert {r.score for r in toxicity.scored(odd_docs, nothing).collect()} == {0.0}
    assert toxicity.scored(no_docs, nothing).count() == 0


# --- phrases --------------------------------------------------------------------

def slow_phrases(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + n] for p, a in found.items() for n in range(2, len(p))
                   for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i:i + n]]}
        rows = []
        for p in found.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_words, shard", [(10 ** 6, 10 ** 6), (20, 300)])
def test_phrases_equal_brute_force(spark, monkeypatch, part_words, shard):
    monkeypatch.setattr(phrases, "SHARD_GRAMS", shard)
    draw, docs = random.Random(6), []
    for i in range(150):
        words = prose(i % 120, draw.randrange(1, 80)).split()
        for _ in range(3):
            words.insert(draw.randrange(len(words) + 1), draw.choice(
                ["New York City", "à la carte", "one\ttwo three four", "so. on", "x x x x x"]))
        docs.append((draw.choice(["en", "en", "xx", None, "und"]), " ".join(words)))
    docs += [("en", None), (None, ""), ("en", " \n .,"), ("fr", "seul")]
    table = spark.createDataFrame(docs, "lang string, text string").withColumn("key", F.lit(1)).repartition(3)
    got = phrases.collocations(table, least=8, top=40, part_words=part_words)
    assert sorted(map(tuple, got.collect())) == slow_phrases(docs, 8, 40)


def test_phrases_of_odd_rows_and_no_rows(odd_docs, no_docs):
    texts = [(r.lang, r.text) for r in odd_docs.collect()]
    got = phrases.collocations(odd_docs)
    assert sorted(map(tuple, got.collect())) == slow_phrases(texts, 30, 2000)
    assert phrases.collocations(no_docs).count() == 0


@pytest.mark.parametrize("width, known_bits", [(1, 0), (1, 5), (2, 0), (2, 9)])
def test_filters_lose_nothing(width, known_bits):
    grams = np.random.default_rng(3).integers(0, 1 << 63, (5000, width)).astype(np.uint64)
    spread = phrases.permuted(grams)
    assert (phrases.restored(spread) == grams).all()
    if known_bits:
        spread[:, 0] = spread[:, 0] >> np.uint64(known_bits) | np.uint64(3 << 64 - known_bits)
    spread, counts = phrases.merged(np.concatenate([spread, spread[:70]]), np.arange(1, 5071))
    packed = phrases.pack_filter(spread, counts, known_bits)
    again = phrases.unpack_filter(3, known_bits, width, *packed)
    assert (again[0] == spread).all() and (again[1] == counts).all()
    assert len(packed[1]) + len(packed[2]) < spread.nbytes


# --- hard negatives -------------------------------------------------------------

def slow_negatives(rows):
    usable = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for i in (i for i in usable if i % 10 == 0):
        scores = sorted((-int(usable[i][1] @ v), j) for j, (_, v) in usable.items() if j != i)
        for p, j in [x for x in scores if usable[x[1]][0] == usable[i][0]][:5]:
            near = [(n, k) for n, k in scores
                    if usable[k][0] != usable[i][0] and -80 * p <= -100 * n <= -100 * p][:5]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + 0.3 * draw.normal(size=6)).round(1).tolist(), int(draw.integers(3)))
            for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(60)]  # equal vectors
    rows += [(500, rows[0][1], None), (510, None, 1), (520, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (530, [float("nan")] * 6, 1),
             (540, rows[1][1], 99), (550, [0.0] * 6, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn(
        "id", F.lit("x")).withColumn("row", F.lit(1))
    anchor = F.col("vec_id") % 10 == 0
    expected = slow_negatives(rows)
    assert len(expected) > 500
    # rows that are delivered twice count once, and several passes give the same
    for docs, per_pass in ((table, 10 ** 5), (table.union(table).repartition(5), 15)):
        got = hard_negatives.hard_negatives(docs, anchor, anchors_per_pass=per_pass)
        assert sorted(map(tuple, got.collect())) == expected
    assert hard_negatives.hard_negatives(table.limit(0), anchor).count() == 0
