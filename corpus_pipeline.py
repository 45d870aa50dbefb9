"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the session, the documents that the stages before it kept and the folder
of the stored tables.  All but the last return documents with their columns unchanged.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from transit_spark.llm import decontamination, packing, quality_rules, simhash, toxicity
from transit_spark.llm.queries import SEQUENCE_TOKENS, TOKENIZER, fold, trusted_ids
from transit_spark.llm.tokens import tokenizer_path
from transit_spark.plans.storage import store_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fold(3) != 1)
    return toxicity.without_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    trusted = trusted_ids(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.good_texts(docs, quality_rules.log_ratios(docs, trusted))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_first_copies(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before it is used."""
    docs, run_id = spark.read.parquet(f"{sf_dir}/documents.parquet"), uuid4().hex
    for n, (name, stage) in enumerate(STAGES):
        path = store_path(spark, "corpus", run_id, f"{n}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
