"""Running token counts of texts, which answer length and budget questions without encoding again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transit_spark.llm.tokens import BatchEncoder, encoder
from transit_spark.llm.words import split_words, text_bytes, text_chunks

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, *range(9, 14)]] = True


def running_counts(encode: BatchEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of all texts end, the tokens up to there, and where each text's words begin.

    The tokenizer treats every word alone.  So the tokens up to the end of a word are those
    up to the word before plus its own: one step from prefix to prefix over a whole text.
    Ends are bytes from the beginning of the text.
    """
    data, starts = text_bytes(texts)
    inside = ~WHITE_SPACE[data]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = starts[1:][np.diff(starts) > 0] - 1
    last[borders] = inside[borders]
    ends = np.flatnonzero(last) + 1
    words = split_words(texts)
    own = np.diff(encode.encode_words(words.distinct)[1])[words.codes]
    before = np.concatenate([[0], np.cumsum(own)])
    many = np.diff(words.starts)
    return ends - np.repeat(starts[:-1], many), before[1:] - np.repeat(before[words.starts[:-1]], many), words.starts


def count_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Exact token counts of every text of ``docs (doc_id, text)`` and of all its beginnings.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, and two arrays with an entry for each
    word: ``ends``, the bytes up to its end, and ``tokens``, the tokens up to there, without
    special tokens.  A beginning that cuts a word has the tokens before that word plus those
    of the part, see ``tokens_of_beginning``.  A NULL text is empty.  Repeated rows are
    counted each; columns of other names are left out.  The tokenizer must treat white
    space as nothing but a border between words.
    """

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        if not encode.by_word:
            raise ValueError(f"{tokenizer} does not treat words alone, so its counts can't be added up")
        for part in text_chunks(batches):
            ends, tokens, starts = running_counts(encode, part["text"])
            lists = [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(x.astype(np.int32))) for x in (ends, tokens)]
            total = np.concatenate([[0], tokens])[starts[1:]] * (np.diff(starts) > 0)
            sizes = np.diff(text_bytes(part["text"])[1])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(total), *lists], ["doc_id", "n_bytes", "n_tokens", "ends", "tokens"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(work, "doc_id long, n_bytes long, n_tokens long, ends array<int>, tokens array<int>")


def bytes_within(budget: int | Column) -> Column:
    """Of a row of ``count_prefixes``: the bytes of the longest run of whole words of at most ``budget`` tokens."""
    fitting = F.size(F.filter("tokens", lambda n: n <= budget))
    return F.when(fitting > 0, F.element_at("ends", fitting)).otherwise(0)


def tokens_of_beginning(encode: BatchEncoder, text: str, ends: list[int], tokens: list[int], size: int) -> int:
    """The exact tokens of the first ``size`` bytes of a text; only a word that is cut there is encoded."""
    whole = int(np.searchsorted(ends, size, side="right"))
    part = text.encode()[ends[whole - 1] if whole else 0 : size].decode()
    return (tokens[whole - 1] if whole else 0) + int(encode.count(pa.array([part]))[0])
