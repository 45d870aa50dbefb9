"""Cutting lineage in iterative and multi-step jobs."""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Where this application keeps what it needs only while it runs.

    Spark makes a folder of its own for each application in the one that the session names.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
    return d


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names: all applications find the same tables in it."""
    return os.path.dirname(checkpoint_root(spark).rstrip("/"))


def hadoop_path(spark: SparkSession, path: str):
    """A path as Hadoop sees it, with the file system that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` in the session's checkpoint folder and return the copy.

    Later steps read the written rows instead of recomputing the plan, and a
    lost executor costs only the work since the last checkpoint.
    """
    return df.checkpoint(eager=True)


def stored_by_key(df: DataFrame, *keys: str, order: tuple[str, ...] = (), path: str | None = None) -> DataFrame:
    """Write ``df`` in buckets of equal ``keys``, replacing an earlier copy at ``path``, and return the copy.

    Joins, groupings and windows on the keys then read it where it lies: only other tables
    move.  Rows are sorted by ``order`` within a bucket.  Without a path the copy is one for
    this application alone.
    """
    spark = df.sparkSession
    path = path or os.path.join(checkpoint_root(spark), f"by-key-{uuid.uuid4().hex}")
    name, buckets = f"by_key_{sha256(path.encode()).hexdigest()[:24]}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*(order or keys))
    rows.option("path", path).saveAsTable(name)
    return spark.table(name)


class LoopState:
    """The state of a loop, written as a table after each step.

    A table's size is known to Spark, which then decides by itself whether to broadcast
    it.  Once a step is written the one before is dropped, so the shared folder never
    holds more than two copies of the state.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = os.path.join(checkpoint_root(spark), f"loop-{uuid.uuid4().hex}")
        self._steps = 0

    def put(self, df: DataFrame) -> DataFrame:
        """Write the next state and read it back."""
        df.write.parquet(self._path(self._steps))
        if self._steps:
            self._drop(self._path(self._steps - 1))
        self._steps += 1
        return self._spark.read.schema(df.schema).parquet(self._path(self._steps - 1))

    def _path(self, step: int) -> str:
        return os.path.join(self._folder, str(step))

    def _drop(self, path: str) -> None:
        place, files = hadoop_path(self._spark, path)
        files.delete(place, True)
