import random
import re
from hashlib import sha256

from transit_spark.llm import fill_in_middle as fim

TEXTS = [
    (1, "one\ntwo\nthree\n"),
    (2, "no line feed at the end\nhere"),
    (3, ""),
    (4, None),
    (5, "\n\n\n"),
    (6, "a mark <S> inside\nstays plain"),
    (7, "zwölf Boxkämpfer\njagen\nÜbeltäter ∑\n"),
    (8, "ends with <\nand with <P\nor <S"),
    (None, "no id\nat all\n"),
    (9, "same\nrow\n"),
    (9, "same\nrow\n"),
    (9, "other row\n"),
]


def expected(doc_id, text, rate=100, spm=50):
    """The rearrangement from its definition, on the whole text."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n, hexed = len(lines), sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(hexed[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, n, "plain", None, None, text
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def hexed(text):
    return sha256((text or "").encode()).hexdigest()


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_texts_and_check_values_follow_the_definition(spark):
    rng = random.Random(4)
    long_lines = "".join("x" * rng.choice([0, 5, 900, 40_000]) + "ü\n" for _ in range(90))
    rows = TEXTS + [(i, "".join(rng.choices(["word ", "\n", "é", "<"], k=rng.randint(1, 60)))) for i in range(20, 80)]
    rows += [(100, long_lines), (101, "one line ∑" * 30_000)]
    # The last two columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id long, text string, piece string, place int").repartition(3)
    wanted = [expected(*r) for r in rows]
    assert {"psm", "spm", "plain"} == {w[2] for w in wanted}
    pieces = fim.fill_in_middle(docs)
    assert in_order(fim.whole_texts(pieces).collect()) == in_order(wanted)
    checks = [(*w[:5], hexed(w[5]), hexed(r[1])) for w, r in zip(wanted, rows, strict=True)]
    assert in_order(fim.digests(pieces).collect()) == in_order(checks)


def test_long_texts_travel_in_small_pieces(spark):
    docs = spark.createDataFrame([(1, "line\n" * 50_000), (2, "y" * 200_000)], "doc_id long, text string")
    pieces = fim.fill_in_middle(docs).collect()
    assert max(len(p.piece) for p in pieces) <= fim.PIECE_BYTES + 3
    # Pieces of a text with short lines hold whole lines.
    assert all(p.piece.endswith((b"\n", b">")) for p in pieces if b"line" in p.piece)


def test_shares_decide_what_is_rearranged(spark):
    rows = [(i, "a\nb\nc\n") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = fim.whole_texts(fim.fill_in_middle(docs, fim.Choice(rearranged=40, spm=10))).collect()
    assert in_order(got) == in_order(expected(*r, rate=40, spm=10) for r in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.digests(fim.fill_in_middle(docs)).count() == 0
