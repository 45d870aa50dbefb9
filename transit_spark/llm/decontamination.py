"""Finding benchmark items inside documents, with a budget of edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.words import text_chunks

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.06
#: Items with fewer characters must occur unchanged, as whole words: with edits they would be found by chance.
LEAST_CHARS = 40
#: Items whose text adds up to about this are searched together.
BLOCK_CHARS = 16 << 20

MATCH_SCHEMA = "doc_id long, item_id long, distance int, first_word long, last_word long"


def plain(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def edit_budget(item: str, share: float = EDIT_SHARE) -> int:
    return int(len(item) * share) if len(item) >= LEAST_CHARS else 0


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether neither a letter nor a digit touches this part of a text."""
    return not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Cut an item into ``budget + 1`` pieces; so many edits leave at least one of them whole."""
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]


class Pattern:
    """An item, ready for Myers' bit-parallel search: one bit for each of its characters."""

    def __init__(self, item: str):
        self.length = len(item)
        self.places: dict[str, int] = defaultdict(int)
        for i, c in enumerate(item):
            self.places[c] |= 1 << i
        self.places = dict(self.places)

    def nearest(self, text: str) -> tuple[int, int]:
        """The least edit distance to any part of ``text``, and where the first such part ends."""
        full, top = (1 << self.length) - 1, 1 << (self.length - 1)
        up, down, distance = full, 0, self.length
        best, end = distance, 0
        for i, c in enumerate(text, 1):
            equal = self.places.get(c, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            right_up = down | (full & ~(diagonal | up))
            right_down = up & diagonal
            if right_up & top:
                distance += 1
            elif right_down & top:
                distance -= 1
            right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
            up = right_down | (full & ~(diagonal | right_up))
            down = right_up & diagonal
            if distance < best:
                best, end = distance, i
        return best, end


class ItemSearch:
    """Searches texts for any of the items, each a pair of its id and its text."""

    def __init__(self, items: list[tuple[int, str]], share: float = EDIT_SHARE):
        self.items = [(i, t, edit_budget(t, share)) for i, t in items]
        self.patterns: dict[int, Pattern] = {}
        found = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            for at, piece in pieces(text, budget):
                found[piece].append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found, by its place in the list: edits, start and end of its nearest part."""
        best: dict[int, tuple[int, int, int]] = {}
        seen = set()
        for last, (length, places) in self.automaton.iter(text) if self.items else ():
            for n, at in places:
                _, item, budget = self.items[n]
                start = last + 1 - length - at
                # Hits that lie within a budget of each other belong to the same place.
                slot = (n, start // (budget + 1))
                if slot in seen:
                    continue
                seen.add(slot)
                if len(item) < LEAST_CHARS:
                    if stands_alone(text, start, last + 1):
                        best.setdefault(n, (0, start, last + 1))
                    continue
                pattern = self.patterns.get(n) or self.patterns.setdefault(n, Pattern(item))
                low = max(0, start - 2 * budget)
                edits, end = pattern.nearest(text[low : start + len(item) + 2 * budget])
                if edits <= budget and (n not in best or edits < best[n][0]):
                    best[n] = (edits, max(0, low + end - len(item)), low + end)
        return best


def _search(docs: DataFrame, items: list[tuple[int, str]], share: float) -> DataFrame:
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(items, share)
        for part in text_chunks(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                text = plain(text)
                for n, (edits, start, end) in search.matches(text).items():
                    first = text.count(" ", 0, start)
                    rows.append((doc_id, items[n][0], edits, first, first + text.count(" ", start, end)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            found = dict(zip(["doc_id", "item_id", "distance", "first_word", "last_word"], map(pa.array, columns), strict=True))
            yield pa.RecordBatch.from_pydict(found | {"distance": found["distance"].cast(pa.int32())})

    return docs.mapInArrow(work, MATCH_SCHEMA)


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items that have a text, in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for n in range(blocks):
        some = [(r.item_id, plain(r.text)) for r in items.where(block == n).orderBy("item_id", "text").collect()]
        yield [x for x in some if x[1]]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """Which of ``docs (doc_id, text)`` contain which items of ``benchmark (item_id, text)``.

    Case and the width of white space don't count.  An item is found if some part of a text
    is within ``share`` edits a character of it; one of fewer than ``LEAST_CHARS`` characters only
    if it occurs unchanged, between other characters than letters and digits.  Returns one row for each such pair:
    ``doc_id``, ``item_id``, ``distance`` (edits to the nearest part) and ``first_word`` and
    ``last_word``, its place by the number of words before.  A document without a match has
    no row.  NULL and blank items are skipped; a repeated document or item gives its rows again.

    Items are searched in blocks of bounded size, each in one pass over all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return reduce(DataFrame.union, [_search(texts, items, share) for items in _item_blocks(benchmark)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``, with all their columns."""

    def cleared(some: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(items, share)
            for part in text_chunks(batches):
                yield part.filter(pa.array([not search.matches(plain(t)) for t in part["text"].to_pylist()], pa.bool_()))

        return some.mapInArrow(work, docs.schema)

    return reduce(cleared, _item_blocks(benchmark), docs)
