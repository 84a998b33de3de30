"""Keeping one record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_invalid_keys(df: DataFrame, key: str, sentinel=0) -> DataFrame:
    """Drop rows whose key is the sentinel or NULL (negative ids stay)."""
    return df.filter(F.col(key) != F.lit(sentinel))


def latest_rank(key: str, recency: str, tiebreak: Sequence[str] = ()) -> Window:
    """Newest-first order within a key; NULL recency ranks below every value.

    ``tiebreak`` columns (descending, NULLs last) make the order total so reruns
    keep the same record when several share the newest date.
    """
    order = [F.col(recency).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return Window.partitionBy(key).orderBy(*order)


def keep_latest(df: DataFrame, key: str, recency: str, tiebreak: Sequence[str] | None = None,
                rank_col: str = "_rank") -> DataFrame:
    """Keep the whole newest record per key; nothing is filled from older records.

    Written as ``row_number() == 1`` so that Spark plans a partial top-1
    (``WindowGroupLimit``) before the shuffle: a key with a third of all rows
    leaves each map task as a single row, so no task receives the hot key's
    full volume.
    """
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in (key, recency)]
    ranked = df.withColumn(rank_col, F.row_number().over(latest_rank(key, recency, tiebreak)))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def latest_per_key(df: DataFrame, key: str, recency: str) -> DataFrame:
    """Each key with its newest recency value and rank 1 (a top-1-per-group listing).

    An aggregate rather than a window: partial aggregation collapses hot keys
    on the map side.
    """
    return df.groupBy(key).agg(F.max(recency).alias(recency), F.lit(1).alias("rank"))
