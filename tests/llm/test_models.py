import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mailgraph.llm import language, quality, transcripts
from tests.llm.conftest import prose


def test_languages_of_held_out_texts(spark):
    # made-up languages with their own letter pairs
    pairs = {"aa": ["ka", "lo", "mi"], "bb": ["ka", "zu", "ti"], "cc": ["éé", "ka", "lo"]}
    draw = random.Random(1)

    def text(name, n):
        return " ".join("".join(draw.choices(pairs[name], k=3)) for _ in range(n))

    train = [(text(k, 50), k) for k in pairs for _ in range(20)] + [(None, "aa"), ("kalo", None)]
    models = language.train(spark.createDataFrame(train, "text string, lang string"))
    test = [(text(k, 30), k) for k in pairs for _ in range(10)]
    rows = language.identified(spark.createDataFrame(test, "text string, truth string"), models).collect()
    assert all(r.lang_pred == r.truth and 0 <= r.score <= 1 for r in rows)
    odd = [(None,), ("",), ("12 $",), ("xqxq wvwv qxqx vwvw" * 20,)]
    rows = language.identified(spark.createDataFrame(odd, "text string"), models).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3
    assert rows[3].lang_pred in pairs and not rows[3].accepted


def test_probabilities_of_a_context_sum_to_one(spark):
    docs = spark.createDataFrame([("the then than thus", "en"), ("der die das dann", "de")],
                                 "text string, lang string")
    models = language.train(docs)
    letters = language.np.array([0, *map(ord, "abcdefghijklmnopqrstuvwxyz")], "uint64")
    letters = letters[models.strings[-1].find(letters)[1]]
    context = language.np.uint64(ord("t") << 32 | ord("h") << 16)
    total = language.np.exp(models.log_probabilities(context | letters)).sum(axis=0)
    unseen = 1 / (len(letters) + 1)
    assert (total <= 1 + 1e-9).all() and (total >= 1 - unseen).all()


def test_language_of_odd_rows_and_no_rows(odd_docs, no_docs):
    models = language.train(odd_docs)
    assert language.identified(odd_docs, models).count() == odd_docs.count()
    nothing = language.train(no_docs)
    assert {r.lang_pred for r in language.identified(odd_docs, nothing).collect()} == {"und"}


def test_a_frequent_language_leaves_rare_ones_their_strings(spark):
    # made-up languages: one with 600,000 different strings, each seen twice
    draw = random.Random(3)
    many = ["".join(map(chr, draw.choices(range(0x4E00, 0x9F00), k=20_000))) for _ in range(30)]
    rows = [(t, "many") for t in many * 2] + [("kalo mika loka", "rare"), ("zuti tizu", "other")]
    models = language.train(spark.createDataFrame(rows, "text string, lang string").repartition(8))
    assert models.languages == ["many", "other", "rare"] and len(models.parts) > 1
    texts = spark.createDataFrame([("mika kalo", "rare"), ("tizu zuti", "other"), (many[0], "many")],
                                  "text string, truth string")
    assert all(r.lang_pred == r.truth for r in language.identified(texts, models).collect())


def test_models_in_parts_give_the_same(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    whole, split = language.train(docs), language.train(docs, part_values=1_500)
    assert len(whole.parts) == 1 < len(split.parts)
    one, other = (language.identified(docs, m).orderBy("doc_id") for m in (whole, split))
    assert one.columns == other.columns
    for a, b in zip(one.collect(), other.collect(), strict=True):
        assert a.score == pytest.approx(b.score)
        assert (a.doc_id, a.text, a.lang_pred, a.accepted) == (b.doc_id, b.text, b.lang_pred, b.accepted)


def test_quality_of_held_out_documents(spark):
    # made-up junk: every word carries symbols
    good = [(i, prose(i, 80), 1) for i in range(60)]
    bad = [(100 + i, " ".join(w + "$$$" for w in prose(i, 80).split()), 0) for i in range(20)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    ranking = quality.train(docs.drop("quality"), docs.drop("text").where("doc_id % 2 = 0"))
    rows = quality.scored(docs, ranking).where("doc_id % 2 = 1").collect()
    assert all((r.score >= quality.CUT) == bool(r.quality) for r in rows)


def test_quality_learns_from_all_labels(spark):
    # made-up documents; 100 of 5,100 good ones hold numbers, those with the last hashes
    last = Window.orderBy(F.desc(F.xxhash64("doc_id")))
    good = spark.range(5100).withColumnRenamed("id", "doc_id").withColumn(
        "text", F.when(F.row_number().over(last) <= 100, "12 345 6789 12").otherwise("all is well here"))
    bad = spark.range(6000, 6050).selectExpr("id AS doc_id", "'$$ all## is $$' AS text")
    docs = good.withColumn("quality", F.lit(1)).union(bad.withColumn("quality", F.lit(0))).cache()
    some = docs.where("text NOT LIKE '12%'")
    whole, part = (quality.train(docs.drop("quality"), d.drop("text")) for d in (docs, some))
    assert abs(whole.weights - part.weights).max() > 1e-3
    assert quality.scored(docs, whole).where("(score >= 0.3) <> (quality = 1)").count() == 0


def test_quality_of_odd_rows_and_no_labels(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    ranking = quality.train(odd_docs, labels)
    rows = quality.scored(odd_docs, ranking)
    assert rows.count() == odd_docs.count() and rows.columns.count("score") == 1
    assert rows.where("score IS NULL OR score < 0.3").count() == 0
    assert quality.scored(no_docs, quality.train(no_docs, labels.limit(0))).count() == 0


# made-up conversations, each with its lines' roles
CHATS = [("User: hi\nmore\nAssistant: hello there", ["+user", "user", "+assistant"]),
         ("Q: why?\nA: because\nQ: so?\nA: yes", ["+user", "+assistant"] * 2),
         ("System: be kind\nUser: hi\nAssistant: hello", ["+system", "+user", "+assistant"])]


@pytest.fixture(scope="module")
def role_model(spark):
    return transcripts.train(spark.createDataFrame(
        CHATS * 10, "transcript string, line_roles array<string>"))


def test_transcripts_are_parsed_back(spark, role_model):
    rows = spark.createDataFrame([(0, CHATS[0][0]), (1, CHATS[2][0]), (2, None), (3, " "),
                                  (4, "Q: what?\nQuelle: well\nQ: ok?")],
                                 "conv_id long, transcript string")
    got = {r.conv_id: r for r in transcripts.formatted(rows, role_model).collect()}
    assert list(zip(got[0].roles, got[0].texts)) == [("user", "hi\nmore"), ("assistant", "hello there")]
    assert got[1].chat.startswith("<|system|>\nbe kind\n<|end|>\n<|user|>\nhi")
    assert got[2].roles == got[3].roles == [] and got[2].chat == ""
    # an unknown speaker between two questions is the assistant
    assert got[4].roles == ["user", "assistant", "user"]


def test_marks_in_a_text_are_escaped():
    assert "<|end|>" not in transcripts.render([("user", "a <|end|> b")]).removesuffix("<|end|>")


def test_rare_speaker_names_keep_their_counts(spark):
    # made-up chats: 30 speakers, of which the odd ones are assistants; some
    # lines look like markers but go on with a turn
    def chat(i):
        return (f"Name{'abcdefghij'[i // 3]}{'xyz'[i % 3]}: hi\nnote: more\nUser: so",
                ["+assistant" if i % 2 else "+system", "assistant" if i % 2 else "system", "+user"])

    labelled = spark.createDataFrame([chat(i) for i in range(30)] * 4,
                                     "transcript string, line_roles array<string>")
    rows = spark.createDataFrame([(i, chat(i)[0], 1, None) for i in range(30)] + [(90, None, 1, None)],
                                 "conv_id long, transcript string, `text hash 2` int, chat string")
    whole, split = (transcripts.formatted(rows, transcripts.train(labelled, shared_markers=n))
                    .orderBy("conv_id") for n in (1_000, 2))
    assert whole.columns == split.columns
    assert whole.collect() == split.collect()
    for r in split.where("conv_id < 90").collect():
        assert r.roles == ["assistant" if r.conv_id % 2 else "system", "user"]
        assert r.texts == ["hi\nnote: more", "so"]
    empty = transcripts.train(labelled.limit(0))
    assert transcripts.formatted(rows, empty).count() == 31
    assert transcripts.formatted(rows.limit(0), empty).count() == 0
