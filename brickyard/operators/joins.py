"""Join helpers: NULL-aware matching and hot-key handling.

No helper forces a broadcast of a table whose size grows with the data; the
planner and adaptive execution choose broadcast or sort-merge from measured
sizes.  Keys that hold a large share of one side are found from a sample
(:func:`find_hot_keys`, a bounded list) and salted over many tasks
(:func:`salted_left_join`); lookups of anti joins are reduced to distinct keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.operators.sizing import broadcast_fits, range_partitions


def hashed(lookup: DataFrame) -> DataFrame:
    """``lookup`` marked to be joined by hash, unless Spark can broadcast it.

    The other side, which has many more rows, is then not sorted and does not spill.
    """
    return lookup if broadcast_fits(lookup) else lookup.hint("shuffle_hash")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              hot_keys: dict | None = None) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (``NOT EXISTS``); NULL left keys stay.

    The right side is reduced to its distinct keys first (repeats cannot change
    the result), so a key repeated a great many times there shuffles as one row.
    ``hot_keys`` of the left side, if given, are salted over many tasks.
    """
    r = right.select(F.col(right_key).alias("_anti_key")).distinct()
    return salted_left_join(left, r, left_key, "_anti_key", hot_keys or {}, how="left_anti")


def not_in(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """SQL ``left_key NOT IN (SELECT right_key FROM right)`` with its NULL rules.

    * an empty right side keeps every left row, NULL keys included;
    * one NULL on the right empties the result;
    * otherwise left rows with a non-NULL key and no match are kept.

    Spark plans the ``NOT IN`` subquery as a broadcast of the right side; here
    the right side is summarised to one row (two counts, the only thing taken
    to the driver) and the matching is an ordinary anti join, which shuffles
    rather than broadcasting a table of any size.
    """
    summary = right.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col(right_key).isNull()).alias("nulls")).first()
    if summary["rows"] == 0:
        return left
    if summary["nulls"] > 0:
        return left.limit(0)
    return anti_join(left.filter(F.col(left_key).isNotNull()), right, left_key, right_key)


# Share of sampled rows from which a key counts as hot, and the sample size.
HOT_KEY_MIN_SHARE = 0.02
HOT_KEY_SAMPLE_FRACTION = 0.01


def find_hot_keys(df: DataFrame, key: str, min_share: float | None = None,
                  sample_fraction: float | None = None, partitions: int | None = None, seed: int = 29) -> dict:
    """Non-NULL keys holding at least ``min_share`` of a row sample, with the tasks each should fill.

    A key gets as many tasks as its share of ``partitions``, which follow the size of ``df``, so a
    salted key leaves no task with more rows than others have.  At most ``1 / min_share`` keys can
    qualify, so what reaches the driver is bounded whatever the data size; the sample is
    aggregated on the executors.
    """
    min_share = HOT_KEY_MIN_SHARE if min_share is None else min_share
    sample_fraction = HOT_KEY_SAMPLE_FRACTION if sample_fraction is None else sample_fraction
    counts = (df.select(F.col(key).alias("_k")).sample(fraction=sample_fraction, seed=seed)
              .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy())
    hot = (counts.filter(F.col("_k").isNotNull()).withColumn("_share", share)
           .filter((F.col("_share") >= min_share) & (F.col("_n") > 1)).collect())
    partitions = partitions or (range_partitions(df) if hot else 1)
    return {r["_k"]: math.ceil(r["_share"] * partitions) for r in hot}


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     hot_keys: dict, hot_side: str = "left", how: str = "left") -> DataFrame:
    """Left equi-join that spreads each of ``hot_keys`` over the number of tasks given for it.

    ``hot_side="left"``: left rows of a hot key get a random salt below its number of tasks
    and the right rows of that key are copied once per salt value.
    ``hot_side="right"``: the right rows of a hot key are salted and the
    left rows copied; copies that land in a salt with no right row are dropped,
    which keeps left-join semantics because a hot key always has right rows.
    Other keys keep salt 0.  With the hot keys on the left, a right side too large to be
    broadcast is joined by hash, so the many rows of the left are never sorted.  Either way every left row meets every right row of
    its key exactly once, so the result equals the plain left join; only the
    rows of hot keys on the other side are copied.  The salt is dropped.

    ``how`` may also be ``"left_semi"`` or ``"left_anti"`` (with the hot keys
    on the left): a salted left row finds a right row of its key exactly when
    the unsalted row would.
    """
    hot_keys = {key: tasks for key, tasks in hot_keys.items() if tasks > 1}
    if hot_side == "left":
        right = hashed(right)
    if not hot_keys:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    if hot_side not in ("left", "right"):
        raise ValueError("hot_side must be 'left' or 'right'")
    if how not in ("left", "left_semi", "left_anti") or (how != "left" and hot_side != "left"):
        raise ValueError("salting supports left joins, and semi or anti joins salted on the left")

    def tasks(key: str) -> Column:
        known = F.create_map(*[F.lit(v) for pair in hot_keys.items() for v in pair])
        return F.coalesce(F.try_element_at(known, F.col(key)), F.lit(1))

    salted_key, copied_key = (left_key, right_key) if hot_side == "left" else (right_key, left_key)
    salt = F.floor(F.rand(seed=31) * tasks(salted_key)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), tasks(copied_key) - 1))
    if hot_side == "left":
        salted_left, salted_right = left.withColumn("_salt_l", salt), right.withColumn("_salt_r", copies)
    else:
        salted_left, salted_right = left.withColumn("_salt_l", copies), right.withColumn("_salt_r", salt)
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_salt_l") == F.col("_salt_r"))
    joined = salted_left.join(salted_right, cond, how)
    if how != "left":
        return joined.drop("_salt_l")
    if hot_side == "right":
        joined = joined.filter(~F.coalesce(F.col(left_key).isin(list(hot_keys)), F.lit(False))
                               | F.col("_salt_r").isNotNull())
    return joined.drop("_salt_l", "_salt_r")
