import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from transit_spark.llm import suffix_tree


@pytest.fixture(scope="module")
def corpus():
    rng, rows = random.Random(9), []
    parts = ["ka", "lo", "mi", "tu", "ren", "sta"]
    for i in range(400):
        rows.append((i, " \n".join("".join(rng.choices(parts, k=rng.randint(1, 5))).title() for _ in range(rng.randint(1, 90)))))
    return [*rows, (900, None), (901, ""), (902, "É é\x1cé"), (903, "x" * 30000), (0, rows[0][1])]


def test_base_scores_follow_their_definition(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus], "doc_id long, text string, score string")
    got = sorted(map(tuple, suffix_tree.score_texts(docs, F.col("doc_id") % 10 == 0).collect()))
    tokens = [(i, [*(t or "").encode().lower().split(), None]) for i, t in corpus]
    seen = Counter(w for i, words in tokens if i % 10 for w in words)
    n, v = sum(seen.values()), len(seen)
    wanted = sorted(
        (i, i % 10 == 0, len(w), sum(seen[x] > 0 for x in w), n, sum(math.log10((seen[x] + 0.1) / (n + 0.1 * (v + 1))) for x in w))
        for i, w in tokens
    )
    assert [r[:5] for r in got] == [r[:5] for r in wanted]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in wanted])
    held = [r for r in got if r[1]]
    assert sum(r[6] for r in held) > sum(r[5] for r in held)  # it knows the parts of words it has not seen
    assert all(r[6] < 0 for r in got)
    assert sum(r[6] for r in got) > sum(r[5] for r in got)


def _gram(text):
    return int.from_bytes(text.encode()[-suffix_tree.LONGEST_CONTEXT - 1 :])


def test_predictions_of_every_state_add_up_to_one(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").select("text", F.lit(True).alias("trains")).dropna()
    grams = suffix_tree.count_grams(suffix_tree.count_words(docs)).select("gram", "n")
    beginnings = [_gram(" " + b) for b in ("", "k", "kalo", "starenka", "zz")]
    after = {b: [(b << 8 | s) & (1 << 56) - 1 for s in range(256)] for b in beginnings}
    every = spark.createDataFrame([(g, 0) for listed in after.values() for g in listed], "gram long, n long")
    lone = spark.createDataFrame([(s, 0) for s in range(256)], "gram long, n long")
    chances = dict(map(tuple, suffix_tree.predict_grams(grams.union(every).union(lone).groupBy("gram").agg(F.sum("n").alias("n"))).collect()))
    for listed in after.values():
        assert sum(chances[g] for g in listed) == pytest.approx(1)
    assert chances[_gram(" ka")] > 10 * chances[_gram(" kx")]
    words = suffix_tree.spell_words(suffix_tree.count_words(docs))
    key = int(suffix_tree.word_hashes(pa.array(["kalo"])).view(np.int64)[0])
    spelled = words.where(F.col("word") == key).first().spelled
    assert 10**spelled == pytest.approx(np.prod([chances[_gram(" kalo "[:i])] for i in range(2, 7)]))


def test_contexts_with_enough_cases_stay_however_large_the_corpus(spark):
    rows = [("qzv", 40, 40), *[(a + b, 3_000_000, 1) for a in "abcd" for b in "efgh"]]
    grams = suffix_tree.count_grams(spark.createDataFrame(rows, "word string, trained long, total long"))
    chances = dict(map(tuple, suffix_tree.predict_grams(grams).collect()))
    assert chances[_gram(" qzv")] > 0.8  # a share of 1e-6 of all letters, but always the same


def test_order_of_words_counts(spark):
    rng, rows = random.Random(4), []
    for i in range(300):
        rows.append((i, " ".join(rng.choice(["red wine", "old town", "deep sea", "so it goes", "so he went"]) for _ in range(20))))
    rows += [(1000, "old town red wine so it goes so he went"), (1001, "town old wine red it so went so goes he")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 5


def test_next_words_chances_follow_their_definition(spark):
    """All words after every run, by a plain walk through the counts of contexts."""
    rng, texts = random.Random(7), []
    for _ in range(200):
        texts.append(" ".join(rng.choice(["a b c", "d b e", "a a", "c"]) for _ in range(9)))
    alone = {"a": 0.3, "b": 0.2, "c": 0.2, "d": 0.1, "e": 0.1, "": 0.1}
    key = {w: int(suffix_tree.word_hashes(pa.array([w])).view(np.int64)[0]) for w in alone}
    words = spark.createDataFrame([(key[w], 100, p) for w, p in alone.items()], "key long, n long, chance double")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    gains = {r.key: r.gain for r in suffix_tree.follow_words(docs, words).collect()}
    cases = Counter()
    for t in texts:
        run = [None, *t.split(), ""]
        cases.update((tuple(run[i - n : i]), run[i]) for n in (1, 2) for i in range(n, len(run)))

    def wanted(context, word):
        if not context:
            return alone[word]
        seen = {w: n for (c, w), n in cases.items() if c == context}
        total, shorter = sum(seen.values()), {w: wanted(context[1:], w) for w in alone}
        if total < suffix_tree.LEAST_CASES:
            return shorter[word]
        chance = {w: max(seen.get(w, 0) - 1, 0) / total + len(seen) / total * shorter[w] for w in alone}
        gain = sum(n * math.log(chance[w] / shorter[w] if n > 1 else len(seen) / total) for w, n in seen.items())
        return (chance if gain >= suffix_tree.LEAST_GAIN else shorter)[word]

    for context in [(None,), ("b",), ("a", "b"), ("d", "b"), (None, "a"), ("c", "c")]:
        got = {}
        for word in alone:
            tokens = np.array([key.get(w, 0) for w in (*context, word)])
            found = 0.0
            for n, (at, before, shorter) in enumerate(suffix_tree._runs(tokens, np.array([0, len(tokens)])), 1):
                if len(at):
                    keys = suffix_tree._mixed(before[-1:], n), suffix_tree._mixed(before[-1:], shorter[-1:])
                    found += sum(gains.get(int(k[0]), 0.0) for k in keys)
            got[word] = alone[word] * 10**found
        assert got == pytest.approx({w: wanted(context, w) for w in alone})
        assert sum(got.values()) == pytest.approx(1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_tree.score_texts(docs, F.lit(False)).count() == 0
    one = spark.createDataFrame([(5, "held out")], "doc_id long, text string")
    row = suffix_tree.score_texts(one, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
