import random
from collections import Counter

import numpy as np
import pytest

from transit_spark.llm import quality_rules


def by_hand(text):
    text = text or ""
    words = text.encode().split()
    runs = list(zip(words, words[1:], words[2:], strict=False))
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(800)]
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(words, k=rng.choice([20, 80, 200])))
        rows.append((i, text if i % 10 else " ".join(w.upper() + "$$$" for w in text.split()), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "a b c a b c a\n\n b c\n\x0b\na b c a b c a", "x"), (903, "é\x1cé \x85 ü", "x")]
    rows += [(904, "again and again " * 40000, "x"), (0, rows[0][1], "x")]
    return rows


def test_figures_and_decisions(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, n_words string")
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 10 and i % 3], "doc_id long")
    ratios = quality_rules.log_ratios(docs, trusted)
    rows = quality_rules.apply_rules(docs, ratios).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((i, *by_hand(t)) for i, t, _ in corpus)
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed and r.doc_id % 10 != 0)
    kept = quality_rules.good_texts(docs, ratios)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.kept)


def test_ngrams_stay_inside_their_text():
    data = np.frombuffer(b"abcdeabcdxyabcd", dtype=np.uint8)
    buckets, inside = quality_rules.hashed_ngrams(data, np.array([0, 5, 9, 9, 11, 15]))
    assert np.flatnonzero(inside).tolist() == [0, 1, 5, 11]
    assert buckets[0] == buckets[5] == buckets[11] != buckets[1]


def test_no_trusted_text_and_no_documents(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, n_words string")
    none = spark.createDataFrame([], "doc_id long")
    assert not quality_rules.log_ratios(docs, none).any()
    ratios = quality_rules.log_ratios(docs.where("false"), none)
    assert quality_rules.apply_rules(docs.where("false"), ratios).count() == 0
