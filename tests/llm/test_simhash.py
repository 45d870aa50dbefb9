import random

import numpy as np
import xxhash

from transit_spark.llm import simhash


def brute_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    """prints: (doc_id, fingerprint). Least id reachable, by repeated passes over all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, x in prints:
            for j, y in prints:
                if (x ^ y).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \n\t", "one", "One TWO three", "a b c d", "a b c d a b c d a", "Ünï çode \x1c x y z w", "w " * 70000]:
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_index_links_match_all_pairs():
    rng = random.Random(5)
    for distance in (0, 3, 4):
        seeds = [rng.getrandbits(64) for _ in range(12)]
        bits = set(seeds)
        for s in seeds:
            for _ in range(60):
                for b in rng.sample(range(64), rng.randint(0, 6)):
                    s ^= 1 << b
                bits.add(s)
        bits = np.array(sorted(bits), dtype=np.uint64)
        index = simhash.GrayIndex(np.zeros(len(bits), dtype=np.int64), bits)
        root = index.links(distance)
        wanted = brute_components(list(enumerate(int(x) for x in index.bits)), distance)
        assert root.tolist() == [wanted[i] for i in range(len(bits))]


def test_near_fingerprints_share_a_masked_pattern():
    rng = random.Random(2)
    masks = simhash.shared_masks(4)
    assert len(masks) == 15
    for _ in range(500):
        x = rng.getrandbits(64)
        y = x
        for b in rng.sample(range(64), 4):
            y ^= 1 << b
        assert any(x & m == y & m for m in masks)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    rows, vocabulary = [], [f"w{i}" for i in range(300)]
    for i in range(0, 120, 4):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 400]))
        rows.append((i, " ".join(words)))
        rows.append((i + 1, " ".join(words).upper()))
        words[len(words) // 2] = "changed"
        rows.append((i + 2, " ".join(words)))
        rows.append((i + 3, "  ".join([*words, "tail"])))
    rows += [(200, None), (201, ""), (202, "\n")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, bits string, component string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [(i, brute_fingerprint(t)) for i, t in rows]
    wanted = brute_components(prints, 4)
    assert {i: r.component_id for i, r in got.items()} == wanted
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{x:016x}" for i, x in prints}
    kept = {r.doc_id for r in simhash.keep_first_copies(docs).collect()}
    assert kept == set(wanted.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_first_copies(docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    one, other, alone = (" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(3))
    rows = [(7, one, "a"), (7, one, "a"), (7, other, "b"), (None, one, "c"), (None, alone, "d"), (None, alone, "d"), (9, other, "e"), (3, None, "f"), (None, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    got = sorted(map(tuple, simhash.keep_first_copies(docs).collect()), key=str)
    assert got == sorted([(7, one, "a"), (7, other, "b"), (None, alone, "d"), (3, None, "f")], key=str)
    assert simhash.keep_first_copies(docs).dtypes == docs.dtypes
