"""Corpus jobs over a folder of stored tables: documents, labels and benchmark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    packing,
    quality_rules,
    simhash,
    suffix_tree,
    token_counts,
    token_records,
    toxicity,
    web_archives,
)
from transit_spark.llm.tokens import tokenizer_path
from transit_spark.plans.storage import store_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
#: Documents with more tokens don't fit a model's window.
WINDOW_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A number from 0 to ``parts - 1`` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def trusted_ids(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("quality") == 1).select("doc_id")


def quality_rule_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide whether it is worth training on."""
    docs = _table(spark, folder, "documents")
    return quality_rules.apply_rules(docs, quality_rules.log_ratios(docs, trusted_ids(_table(spark, folder, "labels"))))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity; a third of the documents is never learned from."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels"), fold(3) != 1)
    return toxicity.score(docs, model).select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its place."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a third of the documents is never learned from."""
    docs = _table(spark, folder, "documents")
    found = language_id.predict_language(docs, language_id.learn_profiles(docs, fold(3) != 1))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def stored_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files, read them back and list the records."""
    target = store_path(spark, "token_records", uuid4().hex)
    files = token_records.write_records(_table(spark, folder, "documents"), target, tokenizer_path(TOKENIZER))
    return token_records.read_records(spark, files)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those that don't fit a model's window."""
    counted = token_counts.count_prefixes(_table(spark, folder, "documents"), tokenizer_path(TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is; a tenth of the documents is never learned from."""
    return suffix_tree.score_texts(_table(spark, folder, "documents"), fold(10) == 0)


def rearranged_document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training and restore it, as check values."""
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(_table(spark, folder, "documents")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages, each payload once, and list the records read back from the archives."""
    target = store_path(spark, "web_archives", uuid4().hex)
    stretches = web_archives.read_archives(web_archives.write_archives(_table(spark, folder, "pages"), target))
    return stretches.where("damage IS NULL").select(
        web_archives.page_number("record_id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"),
        "record_type",
        web_archives.page_number("refers_to").alias("refers_to"),
    )
