"""Where jobs keep stored tables."""

from __future__ import annotations

import os
import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transit_spark.operators.lineage import shared_root
from transit_spark.sources.tables import exists


def store_path(spark: SparkSession, *parts: str) -> str:
    """A location for a stored table under the shared folder, the same in every application."""
    return os.path.join(shared_root(spark), "transit_spark_store", *parts)


def feed_key(folder: str) -> str:
    """A folder-safe name for a feed folder, so stored tables of feeds do not mix."""
    norm = os.path.normpath(folder)
    return f"{re.sub('[^A-Za-z0-9]', '_', os.path.basename(norm))}-{sha256(norm.encode()).hexdigest()[:12]}"


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table that may hold no files yet, or not exist."""
    nothing = spark.createDataFrame([], schema)
    return spark.read.schema(nothing.schema).parquet(path).select(nothing.columns) if exists(spark, path) else nothing


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier copy, and read it back."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
