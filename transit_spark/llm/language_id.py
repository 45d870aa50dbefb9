"""Language identification by the rank order of a text's most frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transit_spark.llm.words import text_chunks

LONGEST_NGRAM = 3
#: N-grams are told apart by a hash of so many values.
BUCKETS = 1 << 14
#: So many of the most frequent n-grams make a profile.
PROFILE_SIZE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_buckets(text: str) -> np.ndarray | None:
    """The hashed n-grams of one to three characters; None if the text has no letter.

    Case doesn't count, and whatever is between two words counts as one space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = letters()[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    chars = np.where(letter, points, np.uint32(32))[keep]
    if letter[0]:
        chars = np.concatenate([[np.uint32(32)], chars])
    code, found = np.zeros(len(chars), dtype=np.uint32), []
    for n in range(min(LONGEST_NGRAM, len(chars))):
        code = code[: len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(1)
        found.append((code * np.uint32(0x9E3779B1)) >> np.uint32(18))
    return np.concatenate(found)


def most_frequent(counts: np.ndarray) -> np.ndarray:
    """The buckets of a profile, most frequent first; of equal ones the lower number comes first."""
    seen = np.flatnonzero(counts)
    if len(seen) > PROFILE_SIZE:
        least = np.partition(counts[seen], len(seen) - PROFILE_SIZE)[len(seen) - PROFILE_SIZE]
        seen = seen[counts[seen] >= least]
    return seen[np.argsort(-counts[seen], kind="stable")][:PROFILE_SIZE]


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks`` has a row for each language: the place of every n-gram, or the profile's size if it has none."""

    languages: tuple[str, ...]
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and how clear the choice is.

        The second value is 1 minus the distance over the sum of the two least distances:
        a half for a tie, 1 if nothing is out of place or there is one language.  A text
        without letters is ``und`` with 0, as is any text if no language was learned.
        """
        buckets = ngram_buckets(text) if text and self.languages else None
        if buckets is None:
            return UNKNOWN, 0.0
        top = most_frequent(np.bincount(buckets, minlength=BUCKETS))
        distances = np.abs(self.ranks[:, top] - np.arange(len(top))).sum(axis=1)
        best = int(np.argmin(distances))
        others = np.delete(distances, best)
        if not len(others) or distances[best] == 0 and others.min() > 0:
            return self.languages[best], 1.0
        both = distances[best] + others.min()
        return self.languages[best], float(1 - distances[best] / both) if both else 0.5


def learn_profiles(docs: DataFrame, learn_from: Column | None = None) -> LanguageProfiles:
    """Profiles of all languages in ``docs (text, lang)``; only rows where ``learn_from`` holds are read.

    N-grams are counted over all of these texts.  Rows without text or language are skipped.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in text_chunks(batches):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                if (buckets := ngram_buckets(text)) is not None:
                    own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": pa.array(seen), "n": pa.array(own[seen])})

    rows = docs.where(F.lit(True) if learn_from is None else learn_from)
    rows = rows.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = rows.dropna().mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "bucket")) - 1
    # At most PROFILE_SIZE rows for each language.
    top = counts.select("lang", "bucket", place.alias("place")).where(F.col("place") < PROFILE_SIZE).toPandas()
    languages = tuple(sorted(top["lang"].unique()))
    ranks = np.full((len(languages), BUCKETS), PROFILE_SIZE, dtype=np.int64)
    ranks[[languages.index(x) for x in top["lang"]], top["bucket"]] = top["place"]
    return LanguageProfiles(languages, ranks)


def predict_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs (doc_id, text)``; other columns are left out."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            found = [profiles.nearest(t) for t in part["text"].to_pylist()]
            columns = [part["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(work, "doc_id long, lang_pred string, score double")
