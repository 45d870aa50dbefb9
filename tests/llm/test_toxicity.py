import random

import numpy as np
import pytest

from transit_spark.llm import toxicity

#: Invented words that stand for insults in this test.
BAD_WORDS = ["grobnik", "grobnal", "sklurt", "vemmox", "trozzle", "quabbit", "plimfer", "zonkard"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(2000)]
    rows = []
    for i in range(900):
        text, toxic = rng.choices(words, k=rng.choice([30, 100, 300])), int(i % 8 == 0)
        for _ in range(5 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(BAD_WORDS) + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(text), toxic))
    # Many copies of a toxic text don't make its other words suspicious.
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)]
    return rows


def test_held_out_texts_are_told_apart(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in corpus], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, x in corpus], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert sum(got[i].predicted == x for i, _, x in corpus) >= 0.98 * len(corpus)
    assert all(r.predicted == int(r.score >= 0.7) and 0 <= r.score <= 1 for r in got.values())
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}


def test_labels_of_rows_left_out_have_no_effect(spark, corpus):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([(i, t) for i, t, _ in corpus], "doc_id long, text string")
    learn = F.col("doc_id") % 3 != 1
    results = []
    for turned in (False, True):
        rows = [(i, 1 - x if turned and i % 3 == 1 else x) for i, _, x in corpus]
        model = toxicity.fit(docs, spark.createDataFrame(rows, "doc_id long, toxic int"), learn)
        results.append((model.marks, model.weights.tolist(), model.bias))
        held = [r.predicted == corpus[r.doc_id][2] for r in toxicity.score(docs, model).collect() if r.doc_id < 900 and r.doc_id % 3 == 1]
        assert sum(held) >= 0.97 * len(held)
    assert results[0] == results[1]


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, "\n\t"), (3, "you idiot, you moron!"), (4, "fine words " * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = toxicity.score(docs, model).collect()
    assert len(scored) == 5 and max(scored, key=lambda r: r.score).doc_id == 3
    nothing = docs.where("false")
    assert toxicity.score(nothing, toxicity.fit(nothing, labels)).count() == 0


def test_label_model_recovers_reliability():
    rng = np.random.default_rng(3)
    toxic = rng.random(60000) < 0.12
    hits, slips = np.array([0.7, 0.5, 0.4, 0.6]), np.array([0.01, 0.02, 0.005, 0.03])
    votes = rng.random((60000, 4)) < np.where(toxic[:, None], hits, slips)
    votes = np.column_stack([votes, votes[:, 0]])  # the last voter repeats the first
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = toxicity.LabelModel(patterns, counts)
    assert abs(model.share - 0.12) < 0.03
    assert np.abs(model.rates[1][:4] - hits).max() < 0.12
    assert model.correlations[0, 4] > 0.9 > 0.3 > model.correlations[1, 2]
