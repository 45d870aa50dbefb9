"""Near duplicates by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.words import text_chunks
from transit_spark.operators.components import connected_components
from transit_spark.operators.lineage import LoopState, checkpointed

BITS = 64
#: Children of an index node.
FANOUT = 8
#: Node pairs looked at together; bounds the memory of a search.
PAIRS_AT_ONCE = 1 << 20
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit SimHash of a text.

    A-Z become lower case, words are split at ASCII white space, and every run of
    ``shingle_words`` words, repeats included, is hashed by XXH64 with seed 42.  A bit of
    the result is set if over half of the hashes have it.  A shorter text is one run;
    one without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width] + 1])
    of = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (of(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist(), strict=True)),
        dtype="<u8",
        count=len(starts),
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, bits)``: every document's fingerprint as a signed 64-bit number."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in part["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        work, "doc_id long, bits long"
    )


def shared_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on at least one.

    The 64 bits are cut into ``max_distance + 2`` blocks.  So many differing bits leave
    at least two blocks equal; there is a mask for every pair of blocks.
    """
    blocks = max_distance + 2
    bounds = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [a | b for a, b in combinations(parts, 2)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The position of each word in the Gray sequence, where neighbours differ by one bit."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A hierarchical index over groups of fingerprints.

    Inside its group each fingerprint stands at its Gray rank, so neighbours agree on many
    bits.  A node covers up to ``FANOUT`` neighbouring nodes of the level below and holds
    the bits that all of them share.  Two nodes whose shared bits already differ too often
    are dropped with everything below them.
    """

    def __init__(self, groups: np.ndarray, bits: np.ndarray):
        order = np.lexsort((gray_rank(bits), groups))
        self.groups, self.bits = groups[order], bits[order]
        self.levels = [(self.bits, np.full(len(bits), ALL_BITS), np.arange(len(bits) + 1))]
        owner = self.groups
        while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            within = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
            starts = np.flatnonzero(within % FANOUT == 0)
            values, shared, _ = self.levels[-1]
            every = np.bitwise_and.reduceat(values, starts)
            some = np.bitwise_or.reduceat(values, starts)
            shared = np.bitwise_and.reduceat(shared, starts) & ~(every ^ some)
            self.levels.append((every & shared, shared, np.append(starts, len(owner))))
            owner = owner[starts]

    def links(self, max_distance: int) -> np.ndarray:
        """For each fingerprint, the first one of those it is linked to, directly or by others.

        Pairs that are linked already are not compared again, so a dense group of near
        copies costs little more than its size, and only one link for each fingerprint
        comes back.
        """
        root = np.arange(len(self.bits))
        top = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            values, shared, _ = self.levels[level]
            apart = np.bitwise_count((values[a] ^ values[b]) & shared[a] & shared[b])
            near = apart <= max_distance
            a, b = a[near], b[near]
            if level == 0:
                root = _joined(root, a, b)
                continue
            if level <= 2 and len(a) > 4096:
                low, high = self._roots(level, root)
                open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
                a, b = a[open_], b[open_]
            # Last in, first out: what lies close together is linked first.
            close = a == b
            for some in (~close, close):
                if some.any():
                    stack += self._below(level, a[some], b[some])
        return root

    def _roots(self, level: int, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = high = root
        for _, _, starts in self.levels[1 : level + 1]:
            low, high = np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])
        return low, high

    def _below(self, level: int, a: np.ndarray, b: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """All pairs of children of the node pairs, each once, in parts of bounded size."""
        starts = self.levels[level][2]
        parts, step = [], max(1, PAIRS_AT_ONCE // FANOUT**2)
        for at in range(0, len(a), step):
            x, y = a[at : at + step], b[at : at + step]
            wide, high = starts[x + 1] - starts[x], starts[y + 1] - starts[y]
            many = wide * high
            pair = np.repeat(np.arange(len(x)), many)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
            left, right = starts[x][pair] + nth // high[pair], starts[y][pair] + nth % high[pair]
            once = (left < right) if level == 1 else (left <= right)
            parts.append((level - 1, left[once], right[once]))
        return parts


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of each pair; every set is named by its least member."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return root
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def near_links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``bits`` within ``max_distance`` of each other.

    Every fingerprint goes once to each masked pattern that it has; those of one pattern
    meet in one task and are searched by a ``GrayIndex``.  A task reads its patterns in
    order and holds only some of them at a time.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), _signed(m).alias("of")) for i, m in enumerate(shared_masks(max_distance))])
    spread = (
        distinct.select("bits", F.explode(masks).alias("m"))
        .select(F.xxhash64("m.mask", F.col("bits").bitwiseAND(F.col("m.of"))).alias("pattern"), "bits")
        .repartition("pattern")
        .sortWithinPartitions("pattern")
    )

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, bits in _whole_groups(batches):
            index = GrayIndex(groups, bits)
            root = index.links(max_distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ends = [pa.array(index.bits[x].view(np.int64)) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return spread.mapInArrow(work, "a long, b long")


def _whole_groups(batches: Iterable[pa.RecordBatch], least: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some whole patterns at a time, from rows sorted by pattern."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups, bits = np.asarray(batch["pattern"]), np.asarray(batch["bits"]).view(np.uint64)
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut and sum(len(g) for g, _ in held) + cut >= least:
            held.append((groups[:cut], bits[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, groups, bits = [], groups[cut:], bits[cut:]
        held.append((groups, bits))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of few differing bits.

    Returns one row per row of ``docs (doc_id, text)``: ``doc_id``, ``fingerprint`` (16
    lower-case hex digits) and ``component_id``, the least ``doc_id`` of the group.
    Documents without words share fingerprint 0 and are linked like any others.  Other
    columns are ignored, whatever their names; an empty table gives an empty result, and a
    repeated row comes back as often as it was given.

    Copies collapse to one fingerprint before anything is compared, so a group of equal
    documents costs one row however large it is.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(near_links(distinct.select("bits"), max_distance)).withColumnsRenamed({"node": "bits"})
    parts = distinct.join(linked, "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    least = parts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = parts.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Exactly one row of each group of near duplicates, with all its columns.

    It is one with the least ``doc_id``; rows without an id take part and stay only where no row
    of their group has one.  The rows are stored with a number each, so that equal ones can
    be told apart.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = LoopState(docs.sparkSession).put(rows)
    texts = rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    groups = near_duplicate_groups(texts, shingle_words, max_distance).select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("document.doc_id")
    first = F.min(F.struct(doc_id.isNull(), doc_id, "row")).alias("first")
    kept = rows.join(groups, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")
