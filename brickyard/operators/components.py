"""Connected components of links between rows, as repeated joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir, warehouse_root

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from there."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, warehouse_root(spark))
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession) -> str:
    """The name of a new folder below the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark, warehouse_root(spark))}/rows-{uuid.uuid4()}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new folder for rows that only the steps inside the block read; removed after it."""
    folder = new_folder(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        yield folder
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """``df`` written in compressed form, to go on from; below ``folder`` or a new folder that stays.

    Spark removes the shuffle files that the rows were made from, so a chain of steps takes the
    disk of its stored rows and of one step's shuffles.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4()}" if folder else new_folder(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (id, component) per linked id.

    ``component`` is the smallest id reachable.  Alternates the large-star and
    small-star steps, which need a number of passes that is logarithmic in
    practice, and ends when a pass leaves the edges as they were.  The result reads rows
    that are stored below ``folder``, if one is given.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), folder)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                         .alias("e")).select("e.*").where("a <> b").distinct())
        edges = stored(small, folder)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
