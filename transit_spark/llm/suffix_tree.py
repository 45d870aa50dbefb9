"""Scoring texts by probabilistic suffix trees, of words and of their letters.

Each word is predicted from the longest known run of words before it.  A state is a context,
the last few words; it exists where the next word is spread measurably differently than after
the next shorter context.  A text's beginning and end count as words.

Without any context, a word is predicted by its letters, byte by byte, in the same way.  As
that depends on the word alone, it is learned from and computed for distinct words.  All words
never seen in training are one event.  Its probability is what the letters leave for words
outside the vocabulary.  Words that were seen have the mean of the letters' prediction and
their own share of the training words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.llm.words import split_words, sums, text_bytes, text_chunks, word_hashes
from transit_spark.operators.lineage import checkpointed

#: A word's beginning and end, and the end of a text: bytes that no word contains.
BORDER, STOP = 32, 10
#: With the byte that follows, a context fits into one positive number.
LONGEST_CONTEXT = 6
#: The most words that predict the next one.
LONGEST_RUN = 2
#: A context with fewer cases than this is no state.
LEAST_CASES = 10
#: How much better than its parent a context must predict what followed it, in nats over all its cases.
LEAST_GAIN = 10.0
#: A state's prediction counts as so many observations of its parent's.
SMOOTHING = 4.0
#: Keys with at least this share of all uses, no more than 1 / share, are looked up in every task.
FREQUENT_SHARE = 1e-6
WORDS_AT_ONCE = 100_000
#: Bits in a set of marks, a power of two.  More keys than fit only let more rows through to the exact tables.
MARKS = 1 << 27
#: Weight of a seen word's own share; the tree's prediction has the rest.
OWN_SHARE = 0.5


def _found(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of every key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


def _framed(inside: np.ndarray, starts: np.ndarray, first, last) -> tuple[np.ndarray, np.ndarray]:
    """Put ``first`` before and ``last`` behind each stretch of ``inside``."""
    wide = starts + 2 * np.arange(len(starts))
    framed, kept = np.empty(wide[-1], dtype=np.int64), np.ones(wide[-1], dtype=bool)
    kept[wide[:-1]] = kept[wide[1:] - 1] = False
    framed[kept] = inside
    framed[wide[:-1]], framed[wide[1:] - 1] = first, last
    return framed, wide


def spelled_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What is predicted in each word, and where each word's part begins.

    The lowest byte of a gram is the predicted one, the higher ones are those before it, back
    to the word's beginning.  An empty word stands for the end of a text.
    """
    data, starts = text_bytes(words)
    symbols, wide = _framed(data, starts, BORDER, np.where(np.diff(starts) > 0, BORDER, STOP))
    room = np.arange(len(symbols)) - np.repeat(wide[:-1], np.diff(wide))
    grams = symbols.copy()
    for n in range(1, LONGEST_CONTEXT + 1):
        grams[n:] |= np.where(room[n:] >= n, symbols[:-n] << (8 * n), 0)
    return grams[room > 0], wide - np.arange(len(wide))


def count_grams(vocabulary: DataFrame) -> DataFrame:
    """``(gram, n, total)`` of ``vocabulary (word, trained)``: cases in training, and in distinct words."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(first, WORDS_AT_ONCE)
                grams, starts = spelled_grams(part["word"])
                distinct, which = np.unique(grams, return_inverse=True)
                n = np.bincount(which, weights=np.repeat(np.asarray(part["trained"]), np.diff(starts)), minlength=len(distinct))
                columns = [distinct, n.astype(np.int64), np.bincount(which, minlength=len(distinct))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "n", "total"])

    counted = vocabulary.select("word", "trained").mapInArrow(work, "gram long, n long, total long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def predict_grams(grams: DataFrame) -> DataFrame:
    """``(gram, chance)``: how likely the last byte of each of ``grams (gram, n)`` is after its longest state.

    All contexts stay in tables, however many there are.  No context has more than 256 rows.
    """
    every = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first = F.col("gram").bitwiseAND(F.lit(255)).alias("gram")
    known = grams.groupBy(first).agg(((F.sum("n") + 0.5) / (every + 0.5 * 256)).alias("chance"))
    same = Window.partitionBy(F.shiftright("gram", 8))
    for length in range(1, LONGEST_CONTEXT + 1):
        inside = F.lit((1 << 8 * (length + 1)) - 1).cast("long")
        cases = grams.groupBy(F.col("gram").bitwiseAND(inside).alias("gram")).agg(F.sum("n").alias("n"))
        cases = cases.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1).cast("long")))
        cases = cases.join(known.select(F.col("gram").alias("shorter"), F.col("chance").alias("before")), "shorter")
        better = F.col("n") * F.log(F.col("n") / F.col("before") + SMOOTHING)
        cases = cases.select("gram", "n", "before", F.sum("n").over(same).alias("cases"), F.sum(better).over(same).alias("better"))
        gain = F.col("better") - F.col("cases") * F.log(F.col("cases") + SMOOTHING)
        chance = (F.col("n") + SMOOTHING * F.col("before")) / (F.col("cases") + SMOOTHING)
        state = (F.col("cases") >= LEAST_CASES) & (gain >= LEAST_GAIN)
        known = cases.select("gram", F.when(state, chance).otherwise(F.col("before")).alias("chance"))
    return known


def _columns(bounded: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table of bounded size, as Arrow brings them."""
    table = bounded.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _with_sums(rows: DataFrame, cut: Callable, keep: str, table: DataFrame, names: list[str]) -> DataFrame:
    """For each row, the sums of the figures ``names`` of ``table (key, total, ...)`` over its keys.

    ``cut`` turns batches into columns, as ``keep`` describes them, all keys and where each
    row's begin.  Frequent keys are looked up in every task.  Rare ones are joined by a
    shuffle, which has no hot key as each of them is rare.
    """
    every = table.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    often = F.col("total") >= max(1.0, every * FREQUENT_SHARE)
    looked_up = _columns(table.where(often).select("key", *names))
    order = np.argsort(looked_up["key"])
    figures = np.stack([looked_up[c].astype(float)[order] for c in names])
    frequent = rows.sparkSession.sparkContext.broadcast((looked_up["key"][order], figures))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, figures = frequent.value
        row = TaskContext.get().partitionId() << 36
        for columns, keys, starts in cut(batches):
            place = _found(known, keys)
            rare = place < 0
            bounds = np.concatenate([[0], np.cumsum(rare)])[starts]
            found = dict(columns)
            for name, figure in zip(names, figures, strict=True):
                found[name] = pa.array(sums(np.where(rare, 0.0, figure[place]) if len(known) else np.zeros(len(keys)), starts))
            found["row"] = pa.array(row + np.arange(len(starts) - 1))
            found["rare"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys[rare], pa.int64()))
            row += len(starts) - 1
            yield pa.RecordBatch.from_pydict(found)

    schema = ", ".join([keep, *[f"{name} double" for name in names], "row long, rare array<long>"])
    summed = checkpointed(rows.mapInArrow(work, schema))
    rare = summed.select("row", F.explode("rare").alias("key")).join(table.where(~often).select("key", *names), "key")
    rare = rare.groupBy("row").agg(*[F.sum(name).alias(f"rare_{name}") for name in names])
    kept = [c for c in summed.columns if c not in (*names, "row", "rare")]
    added = [(F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name) for name in names]
    return summed.drop("rare").join(rare, "row", "left").select(*kept, *added)


def spell_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, trained, total, spelled)``: the hash and log10 probability of each of ``vocabulary (word, trained, total)``."""
    grams = checkpointed(count_grams(vocabulary))
    chances = predict_grams(grams).select("gram", F.log10("chance").alias("spelled"))
    table = checkpointed(grams.join(chances, "gram").select(F.col("gram").alias("key"), "total", "spelled"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for first in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(first, WORDS_AT_ONCE)
                hashes = pa.array(word_hashes(part["word"]).view(np.int64))
                yield {"word": hashes, "trained": part["trained"], "total": part["total"]}, *spelled_grams(part["word"])

    return _with_sums(vocabulary, cut, "word long, trained long, total long", table, ["spelled"])


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, trained, total)`` of all texts of ``docs (text, trains)``, A-Z in lower case.

    ``trained`` counts only texts that train.  The empty word counts the texts.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            trains = np.asarray(part["trains"])
            words = split_words(pc.ascii_lower(part["text"]))
            size = len(words.distinct)
            every = np.bincount(words.codes, minlength=size)
            trained = np.bincount(words.codes[np.repeat(trains, np.diff(words.starts))], minlength=size)
            names = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([""])])
            columns = [names, pa.array([*trained, trains.sum()], pa.int64()), pa.array([*every, len(trains)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "trained", "total"])

    counted = docs.mapInArrow(work, "word string, trained long, total long")
    return counted.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total"))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts between a beginning and an end, and where each text's begin."""
    words = split_words(pc.ascii_lower(texts))
    end = word_hashes(pa.array([""])).view(np.int64)
    return _framed(word_hashes(words.distinct).view(np.int64)[words.codes], words.starts, 0, end)


def _mixed(context: np.ndarray, run: np.ndarray | int) -> np.ndarray:
    x = (context.view(np.uint64) ^ np.uint64(0x632BE59BD9B4E019)) * np.uint64(0x9E3779B97F4A7C15)
    x = ((x ^ (x >> np.uint64(32))) + np.asarray(run).astype(np.int64).view(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def _runs(tokens: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of context: places that have one, the context, and the run that is one word shorter.

    A run is a predicted word with those before it.  Mixing a context with the shorter run
    gives the key of the whole run.
    """
    room = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    runs = tokens
    for length in range(1, LONGEST_RUN + 1):
        at = np.flatnonzero(room >= length)
        context, shorter = runs[at - 1], runs[at]
        yield at, context, shorter
        runs = np.zeros_like(tokens)
        runs[at] = _mixed(context, shorter)


def _marks(keys: DataFrame) -> np.ndarray:
    """A set of bits, of fixed size, in which every ``key`` has its own or shares one."""
    bit = F.col("key").bitwiseAND(F.lit(MARKS - 1).cast("long"))
    place, one = F.shiftright(bit, 6), F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = _columns(keys.groupBy(place.alias("place")).agg(F.bit_or(one).alias("bits")))
    marks = np.zeros(MARKS // 64, dtype=np.int64)
    marks[found["place"]] = found["bits"]
    return marks


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & (MARKS - 1)
    return (marks[bit >> 6] >> (bit & 63)) & 1 > 0


def _with_run_keys(rows: DataFrame) -> DataFrame:
    """Add the ``key`` of each run to ``rows (context, shorter, n, chance)``."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _mixed(np.asarray(batch["context"]), np.asarray(batch["shorter"]))
            yield batch.append_column("key", pa.array(keys))

    return rows.mapInArrow(work, ", ".join([*[f"{n} {t}" for n, t in rows.dtypes], "key long"]))


def follow_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Learn from ``texts (text)`` which word follows which, beyond the chances of ``words (key, n, chance)``.

    Returns ``(key, total, gain)``.  The log10 probability of a word in its text is that of the
    word alone, and the gains of all its contexts and runs that are listed.

    A state gives one case of each word that followed to the shorter context's prediction.  So
    a run seen once is predicted like one never seen, and such runs are only counted.
    """
    spark, known, found = texts.sparkSession, words, []
    start = spark.createDataFrame([(0, LEAST_CASES)], "key long, n long")  # the beginning of a text
    contexts = words.select("key", "n").union(start)
    for length in range(1, LONGEST_RUN + 1):
        marks = spark.sparkContext.broadcast(_marks(contexts.where(F.col("n") >= LEAST_CASES).select("key")))

        def count(batches: Iterable[pa.RecordBatch], length=length, marks=marks) -> Iterator[pa.RecordBatch]:
            for part in text_chunks(batches):
                *_, (_, context, shorter) = (r for n, r in enumerate(_runs(*_tokens(part["text"]))) if n < length)
                often = _marked(marks.value, context)
                context, shorter = context[often], shorter[often]
                _, where, n = np.unique(_mixed(context, shorter), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (context[where], shorter[where], n)], ["context", "shorter", "n"])

        runs = texts.select("text").mapInArrow(count, "context long, shorter long, n long")
        runs = runs.groupBy("context", "shorter").agg(F.sum("n").alias("n"))
        repeated = F.when(F.col("n") > 1, F.col("shorter")).alias("shorter")
        runs = checkpointed(runs.groupBy("context", repeated).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")))
        cases = runs.groupBy("context").agg(F.sum("n").alias("cases"), F.sum("kinds").alias("kinds"))
        cases = cases.where(F.col("cases") >= LEAST_CASES).withColumn("left", F.col("kinds") / F.col("cases"))
        before = known.select("key", F.col("chance").alias("before"))
        # Single runs have no shorter one to look up; by their contexts they spread over all tasks.
        runs = runs.drop("kinds").join(cases, "context").withColumn("key", F.coalesce("shorter", "context"))
        runs = runs.join(before, "key", "left").withColumn("before", F.when(F.col("shorter").isNotNull(), F.col("before")))
        chance = (F.col("n") - 1) / F.col("cases") + F.col("left") * F.col("before")
        runs = runs.withColumn("chance", chance)
        runs = checkpointed(runs.select("context", "shorter", "n", "cases", "left", "before", "chance"))
        better = F.col("n") * F.log(F.coalesce(F.col("chance") / F.col("before"), "left"))
        states = runs.groupBy("context").agg(F.sum(better).alias("better"), F.first("left").alias("left"), F.first("cases").alias("total"))
        states = checkpointed(states.where(F.col("better") >= LEAST_GAIN).drop("better"))
        state = states.select("context", F.lit(True).alias("state"))
        runs = runs.where(F.col("shorter").isNotNull()).join(state, "context", "left")
        gain = F.when(F.col("state"), F.log10(F.col("chance") / F.col("before") / F.col("left")))
        chance = F.when(F.col("state"), F.col("chance")).otherwise(F.col("before"))
        known = checkpointed(_with_run_keys(runs.select("context", "shorter", "n", chance.alias("chance"), gain.alias("gain"))))
        contexts = known
        alone = states.select("context", F.lit(length).cast("long").alias("shorter"), "total", F.log10("left").alias("gain"))
        found += [_with_run_keys(alone).select("key", "total", "gain")]
        found += [known.where(F.col("gain").isNotNull()).select("key", F.col("n").alias("total"), "gain")]
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return checkpointed(every)


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Score all of ``docs (doc_id, text)``, learning from those where ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by single token
    counts, each raised by 0.1) and ``score`` (the model's log10 probability).  A
    NULL text is empty: its only token is the end.  Repeated rows are scored each.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        (~held_out).alias("trains"),
    )
    vocabulary = checkpointed(count_words(texts.select("text", "trains")))
    n, distinct = vocabulary.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    rated = checkpointed(spell_words(vocabulary).withColumn("spelled", F.pow(F.lit(10.0), "spelled")))
    seen = F.col("trained") > 0
    inside = rated.where(seen).agg(F.sum("spelled")).first()[0] or 0.0
    outside = max(1 - inside, 1e-12) * (1 - OWN_SHARE if n else 1.0)
    mean = OWN_SHARE * F.col("trained") / max(n, 1) + (1 - OWN_SHARE) * F.col("spelled")
    table = rated.select(
        F.col("word").alias("key"),
        "total",
        F.log10((F.col("trained") + 0.1) / (n + 0.1 * (distinct + 1))).alias("base_score"),
        F.log10(F.when(seen, mean).otherwise(outside)).alias("score"),
        seen.cast("double").alias("n_known"),
    )
    words = rated.where(seen).select(F.col("word").alias("key"), F.col("trained").alias("n"), mean.alias("chance"))
    follows = follow_words(texts.where("trains"), words)
    marks = docs.sparkSession.sparkContext.broadcast(_marks(follows))
    none = F.lit(0.0)
    table = table.union(follows.select("key", "total", none, "gain", none))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for part in text_chunks(batches):
            tokens, starts = _tokens(part["text"])
            inside = np.ones(len(tokens), dtype=bool)
            inside[starts[:-1]] = False
            places, keys = [np.flatnonzero(inside)], [tokens[inside]]
            for length, (at, context, shorter) in enumerate(_runs(tokens, starts), 1):
                for key in (_mixed(context, length), _mixed(context, shorter)):
                    listed = _marked(marks.value, key)
                    places.append(at[listed])
                    keys.append(key[listed])
            place = np.concatenate(places)
            order = np.argsort(place, kind="stable")
            columns = {"doc_id": part["doc_id"], "trains": part["trains"], "n_tokens": pa.array(np.diff(starts) - 1)}
            yield columns, np.concatenate(keys)[order], np.searchsorted(place[order], starts)

    scored = _with_sums(texts, cut, "doc_id long, trains boolean, n_tokens long", table, ["base_score", "score", "n_known"])
    return scored.select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
