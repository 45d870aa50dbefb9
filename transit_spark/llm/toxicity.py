"""Toxicity scores by weak supervision.

Many weak voters, each a small lexicon or a pattern of word beginnings, say whether a text
looks toxic.  A generative model of their votes estimates how often each voter is right and
which voters repeat one another, and turns every combination of votes into a probability.
A linear classifier is then trained on these probabilities and scores the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.words import plain_words, presence, split_words, text_chunks, word_hashes
from transit_spark.operators.lineage import checkpointed

#: Insults that are voters even where no labelled text has them.
COMMON_INSULTS = (
    "asshole bastard clown cretin degenerate disgusting dumb filth fool garbage idiot imbecile loser moron "
    "pathetic pig scum stupid trash vermin worthless"
).split()
#: Lengths of the word beginnings that may become patterns.
BEGINNINGS = (4, 5, 6)
LEXICON_VOTERS, PATTERN_VOTERS = 10, 4
#: At most about so many labelled rows are used to find marks and to fit the classifier.
MAX_LABELLED_ROWS = 40_000
#: At most so many words and beginnings are marks.
MAX_MARKS = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """``marks`` are words, or word beginnings if they end in ``*``; each has a weight."""

    marks: tuple[str, ...]
    weights: np.ndarray
    bias: float


class LabelModel:
    """How reliable each of some binary voters is, learned from their votes alone.

    ``votes`` has one row for each combination of votes and ``counts`` how many texts gave
    it.  Expectation-maximisation estimates the share of toxic texts and each voter's rate
    of votes among toxic and among other texts.  Correlations that remain between two
    voters among texts of the same kind show that they repeat one another; each voter's
    evidence is divided by one plus the sum of its correlations with the rest.  Beta priors
    say that a voter rarely votes for a harmless text; they matter only for few texts.
    """

    #: Votes expected among harmless and toxic texts, and for how many texts each belief counts.
    PRIOR_RATES, PRIOR_TEXTS = np.array([[0.005], [0.5]]), np.array([[10.0], [4.0]])

    def __init__(self, votes: np.ndarray, counts: np.ndarray, toxic_share: float = 0.1, rounds: int = 200):
        votes, counts = votes.astype(float), counts.astype(float)
        self.share = toxic_share
        self.active = counts @ votes > 0  # a voter that never votes says nothing
        # A voter votes rarely, and mostly for toxic texts.
        overall = (counts @ votes + 0.5) / (counts.sum() + 1)
        self.rates = np.stack([overall * 0.2, np.clip(overall / toxic_share, 0.05, 0.9)])
        self.correlations = np.eye(votes.shape[1])
        for _ in range(rounds):
            before = self.rates
            toxic = self.posterior(votes) * counts
            kinds = np.stack([counts - toxic, toxic])
            self.share = float(np.clip((toxic.sum() + 10 * toxic_share) / (counts.sum() + 10), 1e-4, 0.5))
            expected = self.PRIOR_RATES * self.PRIOR_TEXTS
            self.rates = np.clip((kinds @ votes + expected) / (kinds.sum(axis=1, keepdims=True) + self.PRIOR_TEXTS), 1e-6, 1 - 1e-6)
            apart = [votes - r for r in self.rates]
            joint = sum((x * k[:, None]).T @ x for x, k in zip(apart, kinds, strict=True))
            spread = np.sqrt(np.maximum(np.diag(joint), 1e-12))
            self.correlations = np.clip(joint / np.outer(spread, spread), 0, 1) * np.outer(self.active, self.active)
            np.fill_diagonal(self.correlations, 1)
            if np.abs(self.rates - before).max() < 1e-7:
                break

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with such votes is toxic."""
        clean, toxic = self.rates
        repeated = self.correlations.sum(axis=1)
        weight = self.active / repeated
        yes, no = np.log(toxic / clean) * weight, np.log((1 - toxic) / (1 - clean)) * weight
        return _sigmoid(np.log(self.share / (1 - self.share)) + votes @ yes + (1 - votes) @ no)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(rows: list[np.ndarray], toxic: np.ndarray, counts: np.ndarray, width: int, penalty: float = 0.02):
    """Logistic regression on the marks that texts have, with probabilities as labels."""
    weights, bias = np.zeros(width), -2.0
    flat = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    total = max(counts.sum(), 1.0)
    # Each step is scaled by the curvature that a mark can have at most; marks of a text share it.
    most = max([len(r) for r in rows], default=0) + 1
    curve = np.bincount(flat, weights=counts[owner], minlength=width) * most / 4 + penalty
    speed, speed_bias, eased, eased_bias = np.zeros(width), 0.0, weights, bias
    for step in range(2000):
        off = (_sigmoid(eased_bias + np.bincount(owner, weights=eased[flat], minlength=len(rows))) - toxic) * counts
        ahead = eased - (np.bincount(flat, weights=off[owner], minlength=width) + penalty * eased) / curve
        ahead_bias = eased_bias - off.sum() / (total * most / 4)
        speed, speed_bias = ahead - weights, ahead_bias - bias
        weights, bias = ahead, ahead_bias
        pace = step / (step + 3)
        eased, eased_bias = weights + pace * speed, bias + pace * speed_bias
        if step > 50 and max(np.abs(speed).max(initial=0), abs(speed_bias)) < 1e-5:
            break
    return weights, float(bias)


def _mark_finder(marks: tuple[str, ...]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the pairs (text, mark) that occur."""
    whole = [i for i, m in enumerate(marks) if not m.endswith("*")]
    lookups = [(None, pa.array([marks[i] for i in whole], pa.string()), np.array([*whole, -1]))]
    for n in BEGINNINGS:
        some = [i for i, m in enumerate(marks) if m.endswith("*") and len(m) == n + 1]
        lookups.append((n, pa.array([marks[i][:-1] for i in some], pa.string()), np.array([*some, -1])))

    def find(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        plain = plain_words(words.distinct).cast(pa.string())
        rows, found = [], []
        for length, values, ids in lookups:
            if len(values):
                keys = plain if length is None else pc.utf8_slice_codeunits(plain, 0, length)
                kinds = ids[np.asarray(pc.fill_null(pc.index_in(keys, value_set=values), -1))]
                r, k = presence(words.codes, words.starts, kinds)
                rows.append(r)
                found.append(k)
        if not rows:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        r, k = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((k, r))
        return r[order], k[order]

    return find


def _copy_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Three keys a text, each the least hash of its runs of three words: near copies share some."""
    turns = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
    for part in text_chunks(batches):
        words = split_words(part["text"])
        hashes = word_hashes(words.distinct)[words.codes]
        runs = hashes.copy()
        for n in (1, 2):
            runs[:-n] ^= hashes[n:] * np.uint64(2 * n + 1) if len(runs) > n else 0
        filled = np.flatnonzero(np.diff(words.starts))
        keys = []
        for turn in turns:
            key = np.zeros(part.num_rows, dtype=np.uint64)
            if len(filled):
                mixed = (runs ^ turn) * turn
                mixed ^= mixed >> np.uint64(29)
                key[filled] = np.minimum.reduceat(mixed, words.starts[:-1][filled])
            keys.append(pa.array(key.view(np.int64)))
        yield pa.RecordBatch.from_arrays([part["doc_id"], *keys], ["doc_id", "k0", "k1", "k2"])


def _count_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts have each word and each word beginning."""
    for part in text_chunks(batches):
        words, toxic = split_words(part["text"]), np.asarray(part["toxic"]) == 1
        plain = plain_words(words.distinct).cast(pa.string())
        long_enough = np.asarray(pc.utf8_length(plain))
        for length in (None, *BEGINNINGS):
            keys = plain if length is None else pc.utf8_slice_codeunits(plain, 0, length)
            coded = keys.dictionary_encode()
            kinds = np.where(long_enough > (length or 0), np.asarray(coded.indices), -1)
            rows, found = presence(words.codes, words.starts, kinds)
            n = len(coded.dictionary)
            counts = [np.bincount(found[toxic[rows] == t], minlength=n) for t in (True, False)]
            seen = np.flatnonzero(counts[0] + counts[1])
            names = coded.dictionary.take(pa.array(seen))
            if length is not None:
                names = pc.binary_join_element_wise(names, pa.scalar("*"), "")
            yield pa.RecordBatch.from_arrays([names, *[pa.array(c[seen]) for c in counts]], ["mark", "toxic", "clean"])


def find_marks(labelled: DataFrame) -> list[str]:
    """Words and word beginnings that stand out in the toxic rows of ``labelled (doc_id, text, toxic)``.

    Of near copies one row counts, so the rare words of a copied text don't stand out.
    """
    keys = labelled.select("doc_id", "text").mapInArrow(_copy_keys, "doc_id long, k0 long, k1 long, k2 long")
    for k in ("k0", "k1", "k2"):
        keys = keys.groupBy(k).agg(F.min_by(F.struct("*"), "doc_id").alias("first")).select("first.*")
    single = F.broadcast(keys.select("doc_id"))  # no longer than the bounded set of labelled rows
    counted = (
        labelled.join(single, "doc_id", "left_semi")
        .select("text", "toxic")
        .mapInArrow(_count_marks, "mark string, toxic long, clean long")
        .groupBy("mark")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    share = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    n = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") - n * share) / F.sqrt(n * share * (1 - share))
    best = (
        counted.where((surprise >= 6) & (2 * F.col("toxic") >= n) & (F.col("toxic") >= 4))
        .orderBy(surprise.desc(), "mark")
        .limit(MAX_MARKS)
    )
    return [r.mark for r in best.select("mark").collect()]


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Learn a model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Only documents for which ``learn_from`` holds are read.  Labels serve to find the marks
    that the voters look for; how far each voter is to be trusted is learned from the votes
    on all of these documents.  Without labels the common insults alone are the marks.
    """
    learn = F.lit(True) if learn_from is None else learn_from
    texts = docs.where(learn).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where(learn & F.col("toxic").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    known = checkpointed(known.agg(F.max("toxic").cast("int").alias("toxic")))
    few = F.broadcast(known.where(_share_of("doc_id", MAX_LABELLED_ROWS, known.count())))
    marks = tuple(dict.fromkeys([*COMMON_INSULTS, *find_marks(texts.join(few, "doc_id"))]))
    voter = np.array([
        LEXICON_VOTERS + crc32(m.encode()) % PATTERN_VOTERS if m.endswith("*") else crc32(m.encode()) % LEXICON_VOTERS
        for m in marks
    ])
    find = _mark_finder(marks)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            rows, found = find(part["text"])
            votes = np.zeros(part.num_rows, dtype=np.int64)
            np.bitwise_or.at(votes, rows, 1 << voter[found])
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)), pa.array(found, pa.int32())
            )
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(votes), lists], ["doc_id", "votes", "marks"])

    voted = checkpointed(texts.mapInArrow(vote, "doc_id long, votes long, marks array<int>"))
    # One row for each combination of the voters: a number that does not depend on the texts.
    patterns = voted.groupBy("votes").count().orderBy("votes").toPandas()
    width = LEXICON_VOTERS + PATTERN_VOTERS

    def spelled(votes) -> np.ndarray:
        return np.asarray(votes, dtype=np.int64)[:, None] >> np.arange(width) & 1

    model = LabelModel(spelled(patterns["votes"]), patterns["count"].to_numpy())
    some = voted.where(_share_of("doc_id", MAX_LABELLED_ROWS, int(patterns["count"].sum())))
    rows = some.groupBy("votes", "marks").count().orderBy("votes", "marks").toPandas()
    weights, bias = fit_linear(
        [np.asarray(m, dtype=np.int64) for m in rows["marks"]],
        model.posterior(spelled(rows["votes"])),
        rows["count"].to_numpy().astype(float),
        len(marks),
    )
    return ToxicityModel(marks, weights, bias)


def _share_of(key: str, wanted: int, rows: int) -> Column:
    """Holds for about ``wanted`` of ``rows`` rows, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.lit(int(min(1.0, wanted / max(rows, 1)) * (1 << 20)))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs (doc_id, text)``.

    A text without words, or NULL, gets the score of a text without any mark.  Columns
    other than ``doc_id`` and ``text`` are left out.
    """
    find = _mark_finder(model.marks)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            rows, found = find(part["text"])
            total = model.bias + np.bincount(rows, weights=model.weights[found], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(_sigmoid(total))], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = texts.mapInArrow(work, "doc_id long, score double")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text the model does not call toxic, with all their columns."""
    find = _mark_finder(model.marks)
    least = np.log(threshold / (1 - threshold))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            rows, found = find(part["text"])
            total = model.bias + np.bincount(rows, weights=model.weights[found], minlength=part.num_rows)
            yield part.filter(pa.array(total < least))

    return docs.mapInArrow(work, docs.schema)
