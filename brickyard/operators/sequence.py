"""The next row's value within a key, without sorting a whole key in one task.

``lead(value) over (partition by key order by ...)`` puts every row of a key
into one window partition, so a key holding a third of all rows is sorted by
a single task.  :func:`next_in_order` computes the same column in three
distributed steps:

1. rows are range-partitioned on ``(key, order, random)`` and checkpointed;
   the random last sort column splits even a run of identical rows, and the
   checkpoint (in ``spark.checkpoint.dir``) fixes partitions and order;
2. ``lead`` runs per (range partition, key), so a hot key is handled by as
   many tasks as range partitions it spans;
3. the last row of each (partition, key) group takes the first row of the
   next non-empty partition when that row has the same key.  The table of
   first rows has one row per partition, so its broadcast is bounded by the
   partition count.

Rows that tie on ``(key, order)`` are interchangeable, so which of them comes
first is not defined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir
from brickyard.operators.sizing import range_partitions

_SPLIT_SEED = 11


def next_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                  num_partitions: int | None = None,
                  checkpoint_root: str | None = None,
                  has_next: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the following row of the same key in ``order``
    (ascending, NULLs first; NULL keys form one group), NULL for a key's last row.

    With ``has_next``, also add that boolean column: whether a following row
    exists (it tells a last row from one followed by a NULL value).
    """
    spark = df.sparkSession
    if checkpoint_root is not None:
        ensure_checkpoint_dir(spark, checkpoint_root)
    if num_partitions is None:
        num_partitions = range_partitions(df)
    columns = df.columns
    sort_cols = [F.col(c).asc_nulls_first() for c in [key, *order]] + [F.col("_split")]
    ranged = (df.withColumn("_split", F.rand(seed=_SPLIT_SEED))
                .repartitionByRange(num_partitions, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .checkpoint(eager=True)
                .withColumn("_part", F.spark_partition_id()))

    within = Window.partitionBy("_part", key).orderBy(*sort_cols)
    local = ranged.select("*", F.lead(F.col(value)).over(within).alias("_next_local"),
                          F.lead(F.lit(True)).over(within).alias("_has_next"))

    position = F.struct(*[F.col(c) for c in [key, *order]], F.col("_split"))
    firsts = ranged.groupBy("_part").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), position).alias("_first"))
    by_part = Window.orderBy("_part")
    following = firsts.select(
        F.col("_part").alias("_p"),
        F.lead(F.col("_first")).over(by_part).alias("_following"))

    joined = local.join(F.broadcast(following), F.col("_part") == F.col("_p"), "left")
    continues = F.col("_following").isNotNull() & F.col("_following.k").eqNullSafe(F.col(key))
    from_next_part = F.when(continues, F.col("_following.v"))
    result = F.when(F.col("_has_next"), F.col("_next_local")).otherwise(from_next_part)
    extra = [] if has_next is None else [
        (F.coalesce(F.col("_has_next"), F.lit(False)) | continues).alias(has_next)]
    return joined.select(*[F.col(c) for c in columns], result.alias(out), *extra)
