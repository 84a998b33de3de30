"""Partition counts for steps that fix their own number of partitions.

Range partitioning with an explicit count is not resized by adaptive
execution, so the count must grow with the data: it is the input size (the
sum of the plan's leaf scans, as Spark estimates them from file sizes) times
what rows take in memory for each stored byte, divided by the session's advisory
partition size, and never below ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

ADVISORY_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
DEFAULT_ADVISORY_BYTES = 64 * 1024 * 1024


def _bytes(text: str) -> int:
    units = {"b": 1, "k": 2 ** 10, "m": 2 ** 20, "g": 2 ** 30, "t": 2 ** 40}
    text = text.strip().lower().rstrip("b") or "0"
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


# Upper bound on a computed partition count (about 6 PB at the default
# advisory size); the count only spreads rows, so a bound drops nothing.
MAX_RANGE_PARTITIONS = 100_000

# Bytes that a row takes in a sort for each byte of a compressed file: sales lines are stored
# in about 10 bytes and sorted in over 100.
ROW_EXPANSION = 10


def input_bytes(df: DataFrame) -> int | None:
    """Estimated bytes read by ``df``: the sum of its plan's leaf statistics.

    None when a leaf's size is unknown (Spark then reports its default size,
    as for rows built on the driver or taken from an RDD).
    """
    unknown = _bytes(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2 ** 63 - 1)))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total, it = 0, leaves.iterator()
    while it.hasNext():
        size = it.next().stats().sizeInBytes()
        size = size if isinstance(size, int) else int(size.toString())
        if size >= unknown:
            return None
        total += size
    return total


def range_partitions(df: DataFrame) -> int:
    """Partitions for range-partitioning ``df``: their rows take about the advisory partition size in memory."""
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = _bytes(spark.conf.get(ADVISORY_CONF, str(DEFAULT_ADVISORY_BYTES)))
    size = input_bytes(df)
    if size is None:
        return floor
    return max(floor, min(MAX_RANGE_PARTITIONS, math.ceil(size * ROW_EXPANSION / max(advisory, 1))))


def broadcast_fits(df: DataFrame) -> bool:
    """Whether Spark's estimate of ``df`` lies within the session's limit for broadcast joins."""
    limit = _bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= limit
