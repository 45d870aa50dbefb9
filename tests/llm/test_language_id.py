import random

from pyspark.sql import functions as F

from transit_spark.llm import language_id

#: Word parts of three invented languages.
PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "öt"], "cc": ["ção", "ez", "que", "lo"]}


def test_held_out_texts_are_recognised(spark):
    rng, rows = random.Random(1), []
    for i in range(300):
        lang = rng.choice(sorted(PARTS))
        words = ["".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(rng.choice([4, 30, 200]))]
        rows.append((i, " ".join(words).upper(), lang if i % 3 != 1 else "wrong", lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = language_id.learn_profiles(docs, F.col("doc_id") % 3 != 1)
    assert profiles.languages == ("aa", "bb", "cc")
    got = {r.doc_id: r for r in language_id.predict_language(docs, profiles).collect()}
    assert sum(got[i].lang_pred == lang for i, _, _, lang in rows) >= 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_distance_counts_places(spark):
    docs = spark.createDataFrame([("ab ab b", "x"), ("cc c", "y"), (None, "z"), ("a", None)], "text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert profiles.nearest("ab ab b") == ("x", 1.0)
    assert profiles.nearest("CC-c") == ("y", 1.0)
    for text in (None, "", " \n", "12 + 3", "😀"):
        assert profiles.nearest(text) == ("und", 0.0)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert [tuple(r) for r in language_id.predict_language(docs, profiles).collect()] == [(1, "und", 0.0)]
    assert language_id.predict_language(docs.where("false"), profiles).count() == 0
