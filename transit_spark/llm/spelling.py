"""Grouping the spelling variants of a corpus' words.

Two words are near if one insertion, deletion or replacement of a letter turns one into the
other.  The vocabulary is summed up in blocked Bloom filters, one for each word length, and
these are broadcast.  Tasks then generate all edits of their words and look them up there;
only what the filters know is spelled out and joined with the vocabulary, which removes the
false positives.  The filters have a fixed greatest size: with more words they let more false
positives through to the join, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.words import split_words, text_chunks
from transit_spark.operators.lineage import LoopState

#: What ends a word: anything but ASCII letters and the characters U+00C0 to U+00FF.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
#: Filter bits for each word, as long as the filters do not exceed ``MOST_BLOCKS``.
BITS_PER_WORD = 16
#: Greatest number of 64-bit blocks in all filters, 32 MB.
MOST_BLOCKS = 4 << 20
#: Bits that a word sets in its block.
BITS_SET = 4
#: Words of this length and more share a filter.
LONGEST = 64
#: Edits looked up at once.
EDITS_AT_ONCE = 1 << 18
#: A word has some hundred edits, so a task takes far fewer words than its bytes would allow.
WORDS_PER_TASK = 20_000

BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """The vocabulary of ``docs (text)``: ``word`` and its number of occurrences ``n``.

    A word is a longest run of letters, with A to Z in lower case.  Words with fewer letters or
    occurrences are left out.  A NULL text has no words; repeated rows count each.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            letters = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), NO_LETTERS, " ")
            words = split_words(letters)
            long = pc.greater_equal(pc.utf8_length(words.distinct), least_letters)
            n = pa.array(np.bincount(words.codes, minlength=len(words.distinct)))
            yield pa.RecordBatch.from_arrays([words.distinct.filter(long), n.filter(long)], names=["word", "n"])

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


# Filters


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, BASE, dtype=np.uint64))])


def _letters(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), length)


def _sums(letters: np.ndarray) -> np.ndarray:
    """A word's sum: each letter's number times the power of its distance from the end."""
    return (_mixed(letters.astype(np.uint64)) * _powers(letters.shape[1] - 1)[::-1]).sum(axis=1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters: ``blocks[starts[i]:starts[i + 1]]`` is that of words with i letters."""

    def __init__(self, words_by_length: dict[int, int]):
        counts = np.array([words_by_length.get(i, 0) for i in range(LONGEST + 1)], dtype=np.float64)
        self.n_words = int(counts.sum())
        wanted = counts * BITS_PER_WORD / 64
        wanted *= min(1.0, MOST_BLOCKS / max(1.0, wanted.sum()))
        self.starts = np.concatenate([[0], np.cumsum(np.ceil(wanted).astype(np.int64))])
        self.blocks = np.zeros(self.starts[-1], dtype=np.uint64)

    def places(self, sums: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word, by its sum, and the bits it sets there."""
        shard = min(length, LONGEST)
        size = np.uint64(self.starts[shard + 1] - self.starts[shard])
        mixed = _mixed(sums)
        bits = np.zeros_like(mixed)
        for i in range(BITS_SET):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        # The upper half of the number, as a share of the filter.
        return self.starts[shard] + ((mixed >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64), bits

    def know(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether there may be words of this length with these sums."""
        shard = min(length, LONGEST)
        if self.starts[shard] == self.starts[shard + 1]:
            return np.zeros(sums.shape, dtype=bool)
        block, bits = self.places(sums, length)
        return self.blocks[block] & bits == bits


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The lengths that occur, each with the places of its words."""
    lengths = np.asarray(pc.utf8_length(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        yield length, np.flatnonzero(lengths == length)


def learn_filters(words: DataFrame) -> Filters:
    """The filters of ``words (word)``.  Tasks set the bits, Spark joins them, and only blocks reach the driver."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    filters = Filters(dict(map(tuple, words.groupBy(length).count().collect())))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at in _by_length(batch["word"]):
                block, bits = filters.places(_sums(_letters(batch["word"].take(pa.array(at)).to_pylist(), length)), length)
                yield pa.RecordBatch.from_pydict({"block": block, "bits": bits.view(np.int64)})

    blocks = words.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    filled = blocks.toArrow()
    filters.blocks[np.asarray(filled["block"])] = np.asarray(filled["bits"]).view(np.uint64)
    return filters


# Edits


def known_edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Edits of equally long words that the filters know: their words, places and new letters.

    A new letter of -1 stands for a deletion.  Insertions are found as deletions of the longer word,
    and a replacement is tried only by a greater letter: the other word finds the reverse.
    """
    length = letters.shape[1]
    powers = _powers(length)
    values = _mixed(letters.astype(np.uint64)) * powers[:length][::-1]
    sums = values.sum(axis=1, dtype=np.uint64)
    # Behind a deleted letter nothing changes; the letters before it come one place nearer to the end.
    before = np.cumsum(values, axis=1, dtype=np.uint64) - values
    shorter = before * np.uint64(pow(int(BASE), -1, 1 << 64)) + (sums[:, None] - before - values)
    # Deleting any letter of a row of equal ones gives the same word.
    first = np.ones(letters.shape, dtype=bool)
    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
    if length > 1:
        yield *np.nonzero(filters.know(shorter, length - 1) & first), -1
    for letter in alphabet.tolist():
        row, place = np.nonzero(letters < letter)
        changed = sums[row] - values[row, place] + _mixed(np.array([letter], dtype=np.uint64)) * powers[length - 1 - place]
        known = filters.know(changed, length)
        yield row[known], place[known], letter


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in ``words (word, n)``, in both directions.

    Returns ``word``, ``n``, ``near`` and ``near_n``.  The words must be distinct and not NULL; an
    empty word is near to none.
    """
    filters = learn_filters(words)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect()), dtype=np.int64)
    shared = words.sparkSession.sparkContext.broadcast((filters, alphabet))

    def edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, alphabet = shared.value
        for batch in batches:
            for length, found in _by_length(batch["word"]):
                step = max(1, EDITS_AT_ONCE // length)
                for at in (found[i : i + step] for i in range(0, len(found), step)):
                    some = batch.take(pa.array(at))
                    names = some["word"].to_pylist()
                    for row, place, letter in known_edits(_letters(names, length), alphabet, filters):
                        new = "" if letter < 0 else chr(letter)
                        edited = [names[r][:p] + new + names[r][p + 1 :] for r, p in zip(row.tolist(), place.tolist(), strict=True)]
                        if edited:
                            rows = some.take(pa.array(row))
                            yield pa.RecordBatch.from_arrays([rows["word"], rows["n"], pa.array(edited)], names=["word", "n", "near"])

    tasks = 1 + filters.n_words // WORDS_PER_TASK
    known = words.select("word", "n").repartition(tasks, "word").mapInArrow(edits, "word string, n long, near string")
    pairs = known.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    names = ["word", "n", "near", "near_n"]
    ways = [F.struct(*[F.col(c).alias(n) for c, n in zip(order, names, strict=True)]) for order in (names, names[2:] + names[:2])]
    return pairs.select(F.inline(F.array(*ways)))


# Groups


def spelling_variants(counts: DataFrame, least_ratio: int = 5) -> DataFrame:
    """The usual spelling of every word in ``counts (word, n)``.

    A word's ``form`` is its most frequent near word (of several, the least in code-point
    order), if that occurs at least ``least_ratio`` times as often; otherwise NULL.  ``root`` is
    the last word reached by following the forms, or the word itself.  Also returns
    ``n_near``, the number of near words, and ``form_n``.  ``least_ratio`` must be above 1.
    """
    if least_ratio <= 1:
        raise ValueError("a usual spelling must be more frequent than its variants")
    words = LoopState(counts.sparkSession).put(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= least_ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    formed = LoopState(counts.sparkSession).put(formed)
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``steps (word, root)`` to their ends, twice as far in each round.

    Every step leads to a more frequent word, so there are no circles, and the number of rounds
    grows only with the logarithm of the longest chain.
    """
    state = LoopState(steps.sparkSession)
    steps = state.put(steps)
    while True:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(following, "root", "left_semi").isEmpty():
            return steps
        steps = state.put(steps.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
