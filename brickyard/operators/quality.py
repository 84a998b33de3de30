"""Reusable data-quality checks.

Each check returns a DataFrame of offending rows or a profile; an empty
result is a pass.  Row-level checks are plain predicates so that several can
be evaluated in one scan (see :func:`count_failures`), and per-column checks
stack the columns with ``explode`` instead of scanning the table once per
column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import is_untrimmed


def duplicate_keys(df: DataFrame, key: str, min_count: int = 2, count_col: str = "n") -> DataFrame:
    """Key values held by at least ``min_count`` rows (NULL is one value), with counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
              .filter(F.col(count_col) >= min_count))


def primary_key_violations(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Key values that repeat, and the NULL key if any row has one, with counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
              .filter((F.col(count_col) > 1) | F.col(key).isNull()))


def key_records(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-NULL key occurs on more than one row, unchanged.

    The repeated keys are found by an aggregate (hot keys collapse map-side)
    and the rows are picked with a semi join, so no window gathers a key.
    """
    repeated = duplicate_keys(df.filter(F.col(key).isNotNull()), key).select(key)
    return df.join(repeated, on=key, how="left_semi")


def _stack(columns: Sequence[str], value_of=lambda c: F.col(c).cast("string")) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("column_name"), value_of(c).alias("value"))
                     for c in columns])


def untrimmed_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per input row and listed column whose text has outer spaces."""
    stacked = F.filter(_stack(columns), lambda s: is_untrimmed(s["value"]))
    return (df.select(F.explode(stacked).alias("_c"))
              .select(F.lit(table_name).alias("table_name"),
                      F.col("_c.column_name").alias("column_name"),
                      F.col("_c.value").alias("value")))


def domain_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Each distinct raw value of the listed columns (NULL included) with its row
    count, and the column's number of distinct non-NULL values."""
    counts = (df.select(F.explode(_stack(columns)).alias("_c"))
                .groupBy(F.col("_c.column_name").alias("column_name"),
                         F.col("_c.value").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows")))
    distinct = counts.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    return (counts.join(distinct, "column_name")
                  .select(F.lit(table_name).alias("table_name"), "column_name", "value",
                          "rows", "distinct_values"))


def columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row (column_name) per listed column holding at least one NULL; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"))
                        for c in columns])
    return (counts.select(F.explode(stacked).alias("_c"))
                  .filter(F.col("_c.nulls") > 0)
                  .select(F.col("_c.column_name").alias("column_name")))


def count_failures(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One scan: rows checked and rows failing each named predicate.

    Output: ``check_name, checked_rows, failed_rows``.
    """
    agg = df.agg(F.count(F.lit(1)).alias("_checked"),
                 *[F.count_if(F.coalesce(p, F.lit(False))).alias(name)
                   for name, p in predicates.items()])
    stacked = F.array(*[F.struct(F.lit(name).alias("check_name"),
                                 F.col(name).alias("failed_rows")) for name in predicates])
    return (agg.select(F.col("_checked").alias("checked_rows"), F.explode(stacked).alias("_c"))
               .select(F.col("_c.check_name").alias("check_name"), "checked_rows",
                       F.col("_c.failed_rows").alias("failed_rows")))


def not_positive(c: str) -> Column:
    """NULL, zero or negative."""
    return F.col(c).isNull() | (F.col(c) <= F.lit(0))


def later_than(a: Column, b: Column) -> Column:
    """``a > b``, False when either side is NULL."""
    return F.coalesce(a > b, F.lit(False))


def key_range(df: DataFrame, key: str) -> DataFrame:
    """Surrogate-key profile: rows, distinct keys, min, max and NULL keys."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("distinct_keys"),
                  F.min(key).cast("bigint").alias("min_key"),
                  F.max(key).cast("bigint").alias("max_key"),
                  F.count_if(F.col(key).isNull()).alias("null_keys"))
