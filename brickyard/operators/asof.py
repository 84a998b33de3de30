"""As-of join: each event with the latest version of its key that is not later.

An equi-join on the key would pair every event with every version of the key, and a
window per key would put a key that holds a third of all events into one task.  Here
events and versions are sorted together instead:

1. both are range-partitioned on (key, time, random) and checkpointed, versions before
   events of the same time; a key with many events spans as many partitions as it needs;
2. within a partition each event takes the last version of its key before it;
3. events at a partition's start whose version lies in an earlier partition take it from a
   table with one row per partition, which holds the last version seen until then.

Every event stays, once.  Events without a key or time, before the first version, or
with an unknown key have NULLs.  Versions without a key or time never apply.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir
from brickyard.operators.sizing import range_partitions

_SPLIT_SEED = 13


def asof_join(events: DataFrame, versions: DataFrame, event_on: tuple[str, str],
              version_on: tuple[str, str], take: Mapping[str, str], rank: Sequence[str] = (),
              num_partitions: int | None = None, checkpoint_root: str | None = None) -> DataFrame:
    """Add to ``events`` columns of the latest version at or before each event.

    ``event_on`` and ``version_on`` name the (key, time) columns of each side, ``take`` maps
    new columns to version columns.  Of versions with equal key and time the one with
    the highest ``rank`` columns counts, NULL being lowest, then that with the highest taken values.
    """
    if checkpoint_root is not None:
        ensure_checkpoint_dir(events.sparkSession, checkpoint_root)
    taken = F.struct(*[F.col(old).alias(new) for new, old in take.items()])
    ranked = F.struct(*[F.col(c).alias(f"r{i}") for i, c in enumerate(rank)], taken.alias("v"))

    def side(df: DataFrame, on: tuple[str, str], event: Column, version: Column) -> DataFrame:
        return df.select(F.col(on[0]).alias("_key"), F.col(on[1]).alias("_time"),
                         version.alias("_version"), event.alias("_event"))

    event = F.struct(*[F.col(c) for c in events.columns])
    known = versions.filter(F.col(version_on[0]).isNotNull() & F.col(version_on[1]).isNotNull())
    lines = side(events, event_on, event, F.lit(None))
    both = side(known, version_on, F.lit(None), ranked).distinct().unionByName(lines)
    # Versions come before events of their time, the highest ranked last.
    order = [F.col("_key").asc_nulls_first(), F.col("_time").asc_nulls_first(),
             F.col("_event").isNotNull(), F.col("_version").asc_nulls_first(), F.col("_split")]
    sorted_ = (both.withColumn("_split", F.rand(seed=_SPLIT_SEED))
               .repartitionByRange(num_partitions or range_partitions(both), *order)
               .sortWithinPartitions(*order)
               .checkpoint(eager=True)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_at", F.monotonically_increasing_id()))

    latest = F.last("_version", ignorenulls=True)
    before = Window.partitionBy("_part", "_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    found = sorted_.withColumn("_found", latest.over(before)).filter(F.col("_event").isNotNull())

    # The last version of a partition is all that later partitions can need of it.
    ends = (sorted_.groupBy("_part").agg(F.max_by(
        F.struct("_key", "_version"), F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_end")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_part").alias("_p"), F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    version = F.coalesce("_found", F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._version")))
    return (found.join(F.broadcast(carried), F.col("_part") == F.col("_p"), "left")
            .select("_event", version.alias("_v"))
            .select("_event.*", *[F.col(f"_v.v.{new}").alias(new) for new in take]))
