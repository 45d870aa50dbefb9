"""Token ids of whole batches of texts, exactly as the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from transit_spark.llm.words import split_words

#: Letters whose lower-case form is one composed character, and marks that are neither letters nor digits.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MARKS = r"!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~"
#: Words encoded by one call.
WORDS_AT_ONCE = 512
#: Words whose ids are kept for the next batches; later words are encoded again in each.
KEPT_WORDS = 500_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes texts without special tokens of its own, truncation or padding.

    Where the tokenizer drops white space and so treats every word alone, each distinct
    word of a batch is encoded once.  Plain words take a short way past the split pattern.
    Any other tokenizer encodes the whole texts.
    """

    def __init__(self, path: str):
        # Parallel work comes from Spark's tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.suffix = spec["model"].get("end_of_word_suffix")
        self.by_word = bool(self.suffix) and any(s.get("behavior") == "Removed" for s in steps)
        if self.by_word:
            self.specials = [t["content"] for t in spec["added_tokens"]]
            self.words_only = Tokenizer.from_file(path)
            self.words_only.normalizer = normalizers.Sequence([])
            self.words_only.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            vocabulary = self.tokenizer.get_vocab()
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.ends_word[[i for t, i in vocabulary.items() if t.endswith(self.suffix)]] = True
            self.kept: dict[str, int] = {}
            self.kept_ids, self.kept_starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end.

        A NULL text is empty.  ``end_id`` is appended to every text.
        """
        texts = pc.fill_null(texts, "")
        if self.by_word:
            ids, starts = self._by_word(texts)
        else:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ids, starts = _joined(found)
        if end_id is not None:
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
        return ids, starts

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        return np.diff(self.encode(texts)[1])

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, each as it would be inside a text."""
        names, kept = words.to_pylist(), self.kept
        at = np.fromiter((kept.get(w, -1) for w in names), dtype=np.int64, count=len(names))
        new = np.flatnonzero(at < 0)
        ids, starts = self._encode_new(words.take(pa.array(new)))
        at[new] = len(kept) + np.arange(len(new))
        ids = np.concatenate([self.kept_ids, ids])
        starts = np.concatenate([self.kept_starts, len(self.kept_ids) + starts[1:]])
        if len(kept) + len(new) <= KEPT_WORDS:
            kept.update(zip([names[i] for i in new], at[new].tolist(), strict=True))
            self.kept_ids, self.kept_starts = ids, starts
        return _gathered(ids, starts[at], starts[at + 1] - starts[at])

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words.cast(pa.string())
        easy = np.asarray(pc.match_substring_regex(words, f"^[{LETTERS}]*[{MARKS}]*$"), dtype=bool)
        order = np.concatenate([np.flatnonzero(easy), np.flatnonzero(~easy)])
        plain = words.filter(pa.array(easy))
        both = np.asarray(pc.match_substring_regex(plain, f"^[{LETTERS}]+[{MARKS}]+$"), dtype=np.int64)
        apart = pc.utf8_lower(pc.replace_substring_regex(plain, f"^([{LETTERS}]+)([{MARKS}]+)$", r"\1 \2")).to_pylist()
        lines = [" ".join(apart[i : i + WORDS_AT_ONCE]) for i in range(0, len(apart), WORDS_AT_ONCE)]
        some, _ = _joined([e.ids for e in self.words_only.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(self.ends_word[some]) + 1
        easy_counts = np.diff(np.concatenate([[0], ends[np.cumsum(1 + both) - 1]]) if len(both) else np.zeros(1, np.int64))
        rest, rest_starts = _joined(
            [e.ids for e in self.tokenizer.encode_batch_fast(words.filter(pa.array(~easy)).to_pylist(), add_special_tokens=False)]
        )
        counts = np.concatenate([easy_counts, np.diff(rest_starts)])
        at = np.concatenate([[0], np.cumsum(counts)])
        place = np.argsort(order)
        return _gathered(np.concatenate([some, rest]), at[place], counts[place])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not any(pc.any(pc.match_substring(texts, s, ignore_case=True)).as_py() for s in self.specials):
            texts = pc.ascii_lower(texts)  # the tokenizer lowers them too, but not the special tokens' names
        words = split_words(texts)
        known, known_starts = self.encode_words(words.distinct)
        codes = words.codes
        ids, starts = _gathered(known, known_starts[codes], np.diff(known_starts)[codes])
        return ids, starts[words.starts]


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    flat = np.empty(starts[-1], dtype=np.uint32)
    for x, at in zip(lists, starts, strict=False):
        flat[at : at + len(x)] = x
    return flat, starts


def _gathered(ids: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the stretches of ``ids`` that begin at ``begin`` behind one another."""
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return ids[np.repeat(begin - starts[:-1], counts) + np.arange(starts[-1])], starts


@lru_cache(maxsize=2)
def encoder(path: str) -> BatchEncoder:
    """The encoder of a tokenizer file, loaded once in every Python process."""
    return BatchEncoder(path)
