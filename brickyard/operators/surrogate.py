"""Dense surrogate keys (1..N in a sort order) without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task.  Instead the rows are range-partitioned on the order, sorted within
partitions and checkpointed, which fixes both the partitioning and the order
for the two passes that follow.  Rows that tie on the requested order are
ordered by their remaining columns (so the keys are reproducible), and rows
that are identical in every column - interchangeable - by a seeded random
value, so even one value held by a third of all rows is spread over many
range partitions:

1. rows per partition are counted - a table with one row per partition;
2. a running sum over that small table gives each partition's first key, and
   it is broadcast back (its size is bounded by the partition count);
3. each row's key is its partition's offset plus its position inside the
   partition, read from ``monotonically_increasing_id`` (upper 31 bits:
   partition, lower 33 bits: position), with no further shuffle.

The checkpoint goes to the session's ``spark.checkpoint.dir`` - reliable,
shared storage - so a lost executor recomputes from it and gets the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir
from brickyard.operators.sizing import range_partitions

_POSITION_BITS = 33
_SPLIT_SEED = 7


def _sort_orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_surrogate_key(df: DataFrame, order: Sequence[Column | str], name: str,
                         num_partitions: int | None = None,
                         checkpoint_root: str | None = None) -> DataFrame:
    """Add ``name`` as a dense key 1..N in ``order`` (ascending, NULLs first by default).

    Rows that tie on ``order`` are ordered by their other columns, ascending
    with NULLs first.  The key becomes the first column.
    """
    spark = df.sparkSession
    if checkpoint_root is not None:
        ensure_checkpoint_dir(spark, checkpoint_root)
    if num_partitions is None:
        num_partitions = range_partitions(df)
    named = {c for c in order if isinstance(c, str)}
    sort_orders = _sort_orders(order) + _sort_orders([c for c in df.columns if c not in named])
    tiebreak = F.rand(seed=_SPLIT_SEED)
    ranged = (df.withColumn("_tiebreak", tiebreak)
                .repartitionByRange(num_partitions, *sort_orders, F.col("_tiebreak"))
                .sortWithinPartitions(*sort_orders, F.col("_tiebreak"))
                .checkpoint(eager=True))
    with_id = ranged.withColumn("_row_id", F.monotonically_increasing_id())
    partition = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = with_id.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    keyed = with_id.join(F.broadcast(offsets), partition == F.col("_part"), "inner")
    key = (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name)
    return keyed.select(key, *[F.col(c) for c in df.columns])
