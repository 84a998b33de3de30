"""Top-k with ties, without a global sort or a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (descending) is at most ``k``.

    rank = 1 + number of rows with a larger value, so ties share a rank and may
    return more than ``k`` rows.  Rows with a NULL value are left out.

    Plan: a distributed take-ordered of the k largest values gives the
    threshold (the k-th largest, one value read by the driver); only rows at or
    above it are kept; their distinct values - at most k of them - are ranked
    in a tiny table that is broadcast back.  No step sorts or gathers the whole
    input.
    """
    present = df.filter(F.col(value).isNotNull())
    top_values = present.select(value).orderBy(F.col(value).desc()).limit(k)
    threshold = top_values.agg(F.min(value)).first()[0]
    if threshold is None:
        return present.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    kept = present.filter(F.col(value) >= F.lit(threshold))
    distinct_values = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = distinct_values.select(
        F.col(value).alias("_rank_value"),
        (F.coalesce(F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)) + 1).cast("int").alias(rank_col))
    ranked = kept.join(F.broadcast(ranks), F.col(value) == F.col("_rank_value"), "inner") \
                 .drop("_rank_value")
    return ranked.filter(F.col(rank_col) <= k)
