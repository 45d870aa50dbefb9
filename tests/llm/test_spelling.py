import random
import re
from collections import Counter

import pytest

from transit_spark.llm import spelling

# Made-up texts: frequent words with misspelled copies.
COMMON = ["building", "buildings", "straße", "éclairs", "aabbccdd", "timetable", "zzzzzzzz"]


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def brute_variants(counts, ratio=5):
    forms, rows = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = len(around)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, rows[word], counts.get(forms[word])))
    return out


def misspelled(rng, word, letters="abdegilnstuzéß"):
    at = rng.randrange(len(word) + 1)
    kind = rng.choice("ird")
    return word[:at] + (rng.choice(letters) if kind != "d" else "") + word[at + (kind != "i") :]


def test_variants_match_brute_force(spark):
    rng = random.Random(6)
    words = []
    for word in COMMON:
        words += [word] * rng.choice([300, 900])
        for _ in range(40):
            once = misspelled(rng, word)
            words += [once] * rng.choice([1, 6, 30])
            words += [misspelled(rng, once)] * rng.choice([5, 6])
    words += ["é" * 70, "é" * 70 + "a", "é" * 69 + "a"] * 5 + ["short"] * 50
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "7", "-\n"]).join(words[i : i + 50]).replace("b", "B") for i in range(0, len(words), 50)]
    # The last column bears a name that the operator uses itself.
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "123 !"]], "text string, word int")
    found = re.findall("[A-Za-zÀ-ÿ]+", " ".join(texts).replace("B", "b"))
    counts = {w: n for w, n in Counter(found).items() if len(w) >= 6 and n >= 5}
    got = spelling.word_counts(docs)
    assert dict(map(tuple, got.collect())) == counts
    wanted = brute_variants(counts)
    assert any(r[1] and r[1] != r[2] for r in wanted), "some form has a form of its own"
    assert {tuple(r) for r in spelling.spelling_variants(got).collect()} == wanted


def test_crowded_filters_change_nothing(spark, monkeypatch):
    rng = random.Random(2)
    counts = {"".join(rng.choices("abc", k=rng.choice([6, 7]))): rng.randint(5, 500) for _ in range(600)}
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 8)
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == brute_variants(counts)


def test_only_capital_ascii_letters_are_lowered(spark):
    docs = spark.createDataFrame([("ÉCLAIRS éclairs",)] * 5, "text string")
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"Éclairs", "éclairs"}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,)], "text string")
    assert spelling.spelling_variants(spelling.word_counts(docs)).count() == 0


def test_variants_must_be_rarer(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([("abcdef", 5)], "word string, n long"), 1)
