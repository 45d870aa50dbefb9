import random

from transit_spark.llm import decontamination as dc


def brute_nearest(item, text):
    """Least edit distance of the item to any part of the text, row by row."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i] + [0] * len(text)
        for j, d in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (c != d))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + "q" + text[i:], text[:i] + "q" + text[i + 1 :]])
    return text


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(4)
    for _ in range(200):
        item = "".join(rng.choices("abc d", k=rng.randint(1, 80)))
        text = "".join(rng.choices("abc d", k=rng.randint(0, 60))) + edited(rng, item + " ", rng.randint(0, 6))
        edits, end = dc.Pattern(item).nearest(text)
        assert edits == brute_nearest(item, text)
        assert end == 0 or brute_nearest(item, text[:end]) == edits


def test_finds_exactly_the_items_within_the_budget(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)]
    items += [(90, None), (91, "short"), (92, items[0][1])]
    docs = []
    for i in range(120):
        around = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(2)]
        inside = edited(rng, items[i % 12][1], i % 17).upper().replace(" ", " \n") if i % 3 else "nothing here"
        docs.append((i, f"{around[0]} {inside} {around[1]}", "x"))
    docs += [(500, None, "x"), (501, "", "x"), (502, items[3][1], "x"), (502, items[3][1], "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in dc.benchmark_matches(table, bench).collect()}
    wanted = {}
    for doc_id, text, _ in docs:
        for item_id, item in items:
            item = dc.plain(item)
            if item and (n := brute_nearest(item, dc.plain(text))) <= dc.edit_budget(item):
                wanted[doc_id, item_id] = n
    assert got == wanted and len(wanted) > 30
    kept = [r.doc_id for r in dc.without_benchmark(table, bench).collect()]
    assert sorted(kept) == sorted(i for i, *_ in docs if i not in {d for d, _ in wanted})


def test_words_before_a_match_are_counted(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, f"one  two\nthree {item} four")], "doc_id long, text string")
    row = dc.benchmark_matches(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).first()
    assert (row.item_id, row.distance, row.first_word, row.last_word) == (5, 0, 3, 12)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.benchmark_matches(docs, none).count() == 0
    assert dc.without_benchmark(docs, none).count() == 1
    assert dc.benchmark_matches(docs.where("false"), none).count() == 0


def test_short_items_are_found_as_whole_words_only(spark):
    items = [(1, "What is 7 + 5?"), (2, "cat"), (3, " \n"), (4, "Name the capital of France.")]
    docs = [
        (1, "Asked: what is\n7 + 5? Twelve."), (2, "what is 7 + 52?"), (3, "concatenate"), (4, "a cat."), (5, "CAT"), (6, "cats cat"),
        (7, "what is 17 + 5?"), (8, "name the capital of france."), (9, "name the capitol of france."),
    ]
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.distance) for r in dc.benchmark_matches(table, bench).collect()}
    assert got == {(1, 1, 0), (4, 2, 0), (5, 2, 0), (6, 2, 0), (8, 4, 0)}
    assert sorted(r.doc_id for r in dc.without_benchmark(table, bench).collect()) == [2, 3, 7, 9]
