import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailgraph.config import scratch_dir
from mailgraph.llm import archives, decontamination, fingerprints, mixing, reputation
from tests.llm.conftest import prose


def test_url_parts(spark):
    urls = ["http://A.Example.org/En/1?x#y", "x", None, "ftp://h?q/a", "http://é.B/ü/://z#"]
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        reputation.host_of(url), reputation.path_of(url)).collect()
    assert [tuple(r) for r in rows] == [
        ("a.example.org", "/En/1"), ("", ""), ("", ""), ("h", ""), ("é.b", "/ü/://z")]


def test_longest_rule_wins_else_reputation(spark):
    rules = {"org/": "allow", "a.org/x": "block"}
    pages = [("http://a.org/y", False)] * 3 + [("http://b.a.org/xy", True), ("http://ba.org/x", True)]
    pages += [("http://good.net/", True)] * 40 + [("http://bad.com/", False)] * 40
    pages += [("http://new.bad.com/", None), (None, None)]
    docs = spark.createDataFrame(pages, "url string, good boolean").withColumn("host", F.lit(1))
    rows = reputation.judged(docs, docs, rules).distinct().collect()
    got = {r.url: (r.rule, r.verdict) for r in rows}
    assert got["http://a.org/y"] == ("org/", "allow")
    assert got["http://b.a.org/xy"] == ("a.org/x", "block")
    assert got["http://ba.org/x"] == ("org/", "allow")
    assert got["http://good.net/"] == (None, "allow") and got["http://bad.com/"] == (None, "block")
    assert got["http://new.bad.com/"] == (None, "block")
    assert reputation.judged(docs.limit(0), docs.limit(0), rules).count() == 0


def test_sites_below_a_longer_suffix_have_their_own_reputation(spark):
    pages = [("http://good.co.uk/", True)] * 40 + [("http://bad.co.uk/", False)] * 40
    pages += [("http://new.good.co.uk/", None), ("http://new.bad.co.uk/", None)]
    docs = spark.createDataFrame(pages, "url string, good boolean")
    got = {r.url: r.verdict for r in reputation.judged(docs, docs, {"x.org/": "block"}).collect()}
    assert got["http://new.good.co.uk/"] == "allow" and got["http://new.bad.co.uk/"] == "block"


def test_fingerprints_estimate_similarity(spark):
    words = prose(1, 2000).split()
    rows = [(i, " ".join(words[:1000]), " ".join(words[k:1000 + k])) for i, k in enumerate((0, 200, 500, 1000))]
    rows += [(9, None, ""), (10, "a b", "a  B"), (11, "", "a")]
    docs = spark.createDataFrame(rows, "id int, text string, other string")
    docs = fingerprints.with_fingerprint(fingerprints.with_fingerprint(docs), "other", "second")
    got = {r.id: r.near for r in docs.withColumn("near", fingerprints.likeness(
        F.col("fingerprint"), F.col("second"))).collect()}
    assert got[0] == got[9] == got[10] == 1 and got[11] == 0
    for i, k in ((1, 200), (2, 500), (3, 1000)):
        assert got[i] == pytest.approx((1000 - k) / (1000 + k), abs=0.1)


def test_empty_bins_copy_the_first_filled_one_of_their_walk():
    draw = np.random.default_rng(3)
    sizes = np.array([1, 0, 5, 40, 900])
    hashes = draw.integers(0, 2 ** 64, sizes.sum(), np.uint64)
    got, start = fingerprints.bins_of(hashes, sizes), 0
    for row, size in zip(got.tolist(), sizes):
        filled = {}
        for h in hashes[start:start + size].tolist():
            at = (h >> 55) % fingerprints.BINS
            filled[at] = min(filled.get(at, h % 2 ** 55), h % 2 ** 55)
        start += size
        for at in range(fingerprints.BINS if size else 0):
            donor, step = at, 0
            while donor not in filled:
                step += 1
                donor = int(fingerprints._donor(np.array([at]), step)[0])
            assert row[at] == filled[donor]


def test_edited_benchmark_items_are_found(spark):
    items = [(i, prose(500 + i, 40)) for i in range(5)] + [(8, None), (9, "short")]
    draw, docs = random.Random(2), []
    for i in range(20):
        text = list(items[i % 5][1])
        for _ in range(len(text) * 4 // 100):
            text[draw.randrange(len(text))] = "q"
        docs.append((i, f"{prose(i, 100)}\n{''.join(text).upper()}, {prose(50 + i, 90)}"))
    docs += [(30 + i, prose(i, 300)) for i in range(20)] + [(60, None), (61, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.leaks(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in whole} == {(i, i % 5) for i in range(20)}
    texts = dict(docs)
    for r in whole:
        assert abs(r.start - texts[r.doc_id].index("\n") - 1) <= 3
    # a benchmark that takes several passes gives the same
    assert sorted(decontamination.leaks(table, bench, pass_chars=300).collect()) == sorted(whole)
    assert decontamination.leaks(table, bench.limit(0)).count() == 0
    assert decontamination.leaks(table.limit(0), bench).count() == 0


def fewest_edits(item, text):
    """Edits between an item and the part of a text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_items_of_all_lengths_are_found_as_by_full_alignment():
    draw = random.Random(4)
    items = ["".join(draw.choices("abcdefgh", k=n)) for n in range(1, 61)] + ["", " ?", "ab" * 20]
    texts = [None, ""]
    for item in items * 3:
        text = list(item)
        for _ in range(draw.randint(0, len(item) * decontamination.EDITS // 100 + 1)):
            at = draw.randrange(len(text) + 1)
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "z"])
        texts.append("".join(draw.choices("abcdefgh", k=20)) + "".join(text) + "".join(
            draw.choices("abcdefgh", k=draw.choice([0, 15]))))
    part = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    got = {(r, k): e for r, k, _, _, e in decontamination.matches(
        part, decontamination.index(list(range(len(items))), items))}
    want = {}
    for r, text in enumerate(texts):
        for k, item in enumerate(items):
            edits = fewest_edits(item, text or "") if item.strip(" ?") else 99
            if edits <= decontamination.budget(len(item)):
                want[r, k] = edits
    assert got == want and {k for _, k in got} >= set(range(60))


def test_a_long_run_of_one_letter_is_compared_once_per_band():
    part = pa.RecordBatch.from_pydict({"text": ["x" * 8_000]})
    items = decontamination.index([1], ["x" * 2_000])
    codes, owner, _ = decontamination.folded(["x" * 8_000])
    assert len(decontamination._bands(codes, owner, items, items.grams[0])[0]) < 200
    assert [(r, k, e) for r, k, _, _, e in decontamination.matches(part, items)] == [(0, 0, 0)]


def test_mix_stays_within_a_block_of_its_weights(spark):
    sizes = {"a": 900, "b": 90, None: 30}
    rows = [(i, k) for i, k in enumerate(k for k, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("old"))
    weights = {"a": 5, "b": 3, None: 2}
    got = sorted(mixing.mixed(docs, weights, block=10).collect(), key=lambda r: (r.slot, r.place))
    assert {r.doc_id for r in got} == set(range(len(rows)))
    assert len({(r.slot, r.place) for r in got}) == len(got)
    placed = dict.fromkeys(weights, 0)
    blocks = {r.slot: r.source for r in got}
    for at in range(len(blocks)):
        placed[blocks[at]] += 1
        assert all(abs(placed[k] - (at + 1) * w / 10) < 1 for k, w in weights.items())
    with pytest.raises(ValueError):
        mixing.mixed(docs, {"a": 1})
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_serves_weights_too_small_to_round(spark):
    sizes = {"large": 40_000, "small": 1}
    docs = spark.range(40_001).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") < 40_000, "large").otherwise("small").alias("source"))
    # weights as the sizes: every document once
    got = mixing.mixed(docs, sizes, block=1)
    assert got.count() == got.select("slot").distinct().count() == 40_001
    assert got.where("repeat > 0").count() == 0


def test_mix_of_many_small_sources_keeps_to_exact_weights():
    documents = [5_000, 3_000, *[20] * 100]
    weights = mixing.whole_weights([n ** 0.7 for n in documents])
    length = mixing.mix_length(weights, documents, 16)
    placed, total = [0] * len(weights), sum(weights)
    for at, i in enumerate(mixing.schedule(weights, [-(-n // 16) for n in documents], length), 1):
        placed[i] += 1
        assert all(abs(n * total - at * w) < total for n, w in zip(placed, weights))
    assert sum(placed) == length and all(16 * n >= d for n, d in zip(placed, documents))


def test_archive_round_trip(spark, monkeypatch):
    big = "<p>" + prose(1, 400)
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (5000, "http://b/", big), (4, "http://c/", "é"),
             (5, "http://d/", "é"), (6, "http://e/", None), (7, "http://f/", prose(2, 90_000))]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    folders = [scratch_dir(spark, "archive") for _ in range(2)]
    lists = [archives.write_archive(docs.repartition(n), f, "2024-01-01T00:00:00Z", file_bytes=500)
             .orderBy("file").collect() for n, f in zip((1, 5), folders)]
    assert lists[0] == lists[1] and len(lists[0]) > 2  # same bytes, however the rows arrive
    got = {r.key: r for r in archives.read_archive(spark, folders[0]).collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        revisit = html == big and key != 5000
        assert got[key].payload == (None if revisit else data)
        assert (got[key].payload_bytes, got[key].payload_digest, got[key].record_type, got[key].refers_to) == (
            len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
            5000 if revisit else None)
    monkeypatch.setattr(archives, "TASK_BYTES", 1_000)
    assert archives.read_archive(spark, folders[0]).rdd.getNumPartitions() > 2
    assert archives.read_archive(spark, folders[0]).count() == len(pages)
    empty = scratch_dir(spark, "archive")
    assert archives.write_archive(docs.limit(0), empty, "2024-01-01T00:00:00Z").count() == 0
    assert archives.read_archive(spark, empty).count() == 0


def test_pipeline_keeps_clean_documents(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.columns == docs.columns
        assert kept.count() > 0.7 * docs.count()
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tiny).select("doc_id").distinct().count() == docs.count()


def test_pipeline_with_missing_and_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    item = prose(90, 60)
    # the short item is in every text and tells of no leak
    spark.createDataFrame([(1, item), (2, "e")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    texts = [(1, prose(1, 80)), (1, prose(1, 80)), (2, prose(2, 80)), (2, prose(3, 80)),
             (None, prose(4, 80)), (None, prose(5, 80)), (None, prose(2, 80)),
             (None, f"{prose(6, 80)} {item} {prose(7, 80)}")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near_copies", "repeated_text", "benchmark_leaks"):
        docs = stages[name](spark, docs, str(tmp_path))
    # gone: the second delivery of 1, the copy of 2 without an id, and the leak
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        (i or 0, t) for i, t in [texts[0], *texts[2:6]])


def test_pipeline_leaves_texts_alone_that_share_an_id(spark, tmp_path):
    import corpus_pipeline

    item, line = prose(90, 60), prose(91, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    whole = [(i, prose(10 + i, 120)) for i in (3, 4, 5)]
    # under each id, beside a text of its own: a near copy, a repeated line, a leak
    other = [(3, prose(1, 80) + " end"), (4, f"{prose(7, 80)} {line}"), (5, f"{prose(8, 80)} {item}")]
    first = [(1, prose(1, 80)), (2, f"{line} {prose(9, 80)}")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in first + other + whole],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near_copies", "repeated_text", "benchmark_leaks"):
        docs = stages[name](spark, docs, str(tmp_path))
    left = [(r.doc_id, r.text) for r in docs.collect()]
    assert set(whole) < set(left) and first[0] in left
    assert not {3, 5} & {i for i, t in left if (i, t) not in whole}
    assert sum(line in t for _, t in left) == 1 and len(left) == 6
