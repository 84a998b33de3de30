"""Version histories: validity ranges rebuilt from start dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.sequence import next_in_order


def derive_validity(df: DataFrame, key: str, start: str, end: str,
                    tiebreak: Sequence[str] = (), checkpoint_root: str | None = None) -> DataFrame:
    """Set ``end`` to the day before the next version's start; NULL for the last.

    Versions are the rows sharing ``key``, ordered by ``start`` (NULL first) and
    then by ``tiebreak``.  The source's own end date is replaced.  The next
    start is found with :func:`brickyard.operators.sequence.next_in_order`, so a
    key with very many versions is not sorted by one task.
    """
    nxt = next_in_order(df, key, [start, *tiebreak], start, "_next_start",
                        checkpoint_root=checkpoint_root)
    return nxt.select(*[F.date_sub(F.col("_next_start"), 1).alias(end) if c == end else F.col(c)
                        for c in df.columns])


def derive_validity_window(df: DataFrame, key: str, start: str, end: str,
                           tiebreak: Sequence[str] = ()) -> DataFrame:
    """Plain window form of :func:`derive_validity` (one sort per key).

    The plain formulation that tests compare with; prefer :func:`derive_validity`.
    """
    order = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(end, F.date_sub(F.lead(start).over(w), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions with no end date."""
    return df.filter(F.col(end).isNull())
