"""Rules that tell texts worth training on from junk.

A first rule set counts words, symbols and repetition.  The second compares how well two
multinomial distributions of hashed character n-grams explain a text: one of trusted texts,
one of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.words import Words, split_words, sums, text_bytes, text_chunks

NGRAM_BYTES = 4
BUCKETS = 1 << 16
#: At most about so many trusted texts describe the target; the corpus is always counted whole.
MAX_TRUSTED_ROWS = 100_000
#: Texts below this mean log-likelihood ratio an n-gram are rejected.
LEAST_RATIO = -0.5
#: Fewer words than this, or more repeated words in 100 than that, fail the first rules.
LEAST_WORDS, MOST_REPEATED = 50, 50

RULES_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, base_failed boolean, kept boolean"
)


def hashed_ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at every byte, and whether it lies within one text."""
    n = max(0, len(data) - NGRAM_BYTES + 1)
    code = np.zeros(n, dtype=np.uint32)
    for i in range(NGRAM_BYTES):
        code = (code << np.uint32(8)) | data[i : i + n]
    inside = np.ones(len(data), dtype=bool)
    for i in range(1, NGRAM_BYTES):
        ends = starts[1:] - i
        inside[ends[ends >= starts[:-1]]] = False
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64), inside[:n]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, trusted = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for part in text_chunks(batches):
        data, starts = text_bytes(part["text"])
        buckets, inside = hashed_ngrams(data, starts)
        corpus += np.bincount(buckets[inside], minlength=BUCKETS)
        chosen = np.repeat(np.asarray(part["trusted"]), np.diff(starts))[: len(buckets)]
        trusted += np.bincount(buckets[inside & chosen], minlength=BUCKETS)
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, corpus[seen], trusted[seen])], ["bucket", "corpus", "trusted"])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """For each n-gram bucket, the log of its share in trusted texts over its share in ``docs``.

    ``trusted (doc_id)`` names the texts to trust.  If none of them is among ``docs``, no
    n-gram speaks for or against a text and all ratios are 0.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).distinct()
    share = min(1.0, MAX_TRUSTED_ROWS / max(ids.count(), 1))
    few = ids.where(F.pmod(F.xxhash64("trusted_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    flagged = docs.select("doc_id", "text").join(F.broadcast(few), F.col("doc_id") == F.col("trusted_id"), "left")
    counts = (
        flagged.select(F.col("text").cast("string").alias("text"), F.col("trusted_id").isNotNull().alias("trusted"))
        .mapInArrow(_count_ngrams, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()  # one row for each bucket
    )
    both = np.ones((2, BUCKETS))
    if counts["trusted"].sum() > 0:
        both[:, counts["bucket"]] += counts[["trusted", "corpus"]].to_numpy().T
    shares = both / both.sum(axis=1, keepdims=True)
    return np.log(shares[0] / shares[1])


def repeated_words(words: Words) -> np.ndarray:
    """For each text, how many words lie in a run of three words that it has more than once."""
    codes, starts = words.codes.astype(np.int64), words.starts
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    runs = np.flatnonzero(owner[2:] == owner[:-2])
    kinds = len(words.distinct)
    pairs = codes[runs] * kinds + codes[runs + 1]
    if kinds >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs * kinds + codes[runs + 2]
    order = np.lexsort((keys, owner[runs]))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[runs][order][1:] == owner[runs][order][:-1])
    again = np.zeros(len(runs), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(codes), dtype=np.int64)
    for i in range(3):
        covered[runs[again] + i] = 1
    return sums(covered, starts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, how many of its lines that have a word equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = lists.flatten().dictionary_encode()
    bounds = np.asarray(lists.offsets, dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    filled = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary))) > 0
    codes = np.asarray(coded.indices, dtype=np.int64)
    keep = filled[codes] if len(codes) else np.zeros(0, dtype=bool)
    kinds = max(len(coded.dictionary), 1)
    first = np.unique(owner[keep] * kinds + codes[keep])
    return np.bincount(owner[keep], minlength=len(texts)) - np.bincount(first // kinds, minlength=len(texts))


SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1


def measure(texts: pa.Array, ratios: np.ndarray) -> dict[str, pa.Array]:
    """All figures of some texts, and the two decisions that follow from them."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    data, starts = text_bytes(texts)
    buckets, inside = hashed_ngrams(data, starts)
    each = np.zeros(len(data))
    each[: len(buckets)] = np.where(inside, ratios[buckets], 0)
    ngrams = np.maximum(np.diff(starts) - NGRAM_BYTES + 1, 0)
    chars = np.asarray(pc.utf8_length(words.distinct), dtype=np.int64)
    n_words, n_repeated = np.diff(words.starts), repeated_words(words)
    ratio = sums(each, starts) / np.maximum(ngrams, 1)
    failed = (n_words < LEAST_WORDS) | (100 * n_repeated > MOST_REPEATED * n_words)
    found = {
        "n_words": n_words,
        "word_chars": sums(chars[words.codes], words.starts),
        "n_symbols": sums(SYMBOLS[data], starts),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": n_repeated,
        "ratio": ratio,
        "base_failed": failed,
        "kept": ~failed & (ratio >= LEAST_RATIO),
    }
    return {name: pa.array(column) for name, column in found.items()}


def apply_rules(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Measure every text of ``docs (doc_id, text)`` and decide whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``ratio`` (mean log-likelihood ratio of the text's n-grams, 0 if it
    has none), ``base_failed`` and ``kept``.  NULL counts as an empty text, which fails.
    Repeated rows are measured each; columns of other names are left out.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"]} | measure(part["text"], ratios))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(work, RULES_SCHEMA)


def good_texts(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The rows of ``docs`` that all rules keep, with all their columns."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            yield part.filter(measure(part["text"], ratios)["kept"])

    return docs.mapInArrow(work, docs.schema)
