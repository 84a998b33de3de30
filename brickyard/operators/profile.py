"""Cheap column profiles: exact row and NULL counts with estimated distinct counts.

Distinct counts are estimated with HyperLogLog sketches (Apache DataSketches,
``hll_sketch_agg``): each task builds a fixed-size sketch and the sketches are
merged, so nothing is shuffled by value and memory does not grow with the
number of distinct values.  With ``lg_config_k = 14`` the relative standard
error is about 0.8%; small counts are exact in the sketch's list mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the number of sketch buckets.
LG_CONFIG_K = 14

_SKETCHABLE = (T.IntegerType, T.LongType)


def sketch_input(c: Column, data_type: T.DataType) -> Column:
    """``c`` in a form the sketch counts exactly like the original values.

    The sketch ignores empty texts, so texts get a fixed first character (a
    one-to-one mapping that keeps ``''`` as a value of its own); types the
    sketch does not accept use their exact text form.
    """
    if isinstance(data_type, T.StringType):
        return F.concat(F.lit("#"), c)
    if isinstance(data_type, _SKETCHABLE):
        return c
    return F.concat(F.lit("#"), c.cast("string"))


def _sketch_input(df: DataFrame, name: str) -> Column:
    return sketch_input(F.col(name), df.schema[name].dataType)


def approx_distinct(c: Column, lg_config_k: int = LG_CONFIG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def column_profile(df: DataFrame, table_name: str, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """One row per column: rows, NULLs and approximate distinct non-NULL values.

    A single aggregation over the table.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(cols)],
                 *[approx_distinct(_sketch_input(df, c), lg_config_k).alias(f"_ndv_{i}")
                   for i, c in enumerate(cols)])
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"_nulls_{i}").alias("nulls"),
                                 F.col(f"_ndv_{i}").alias("approx_distinct"))
                        for i, c in enumerate(cols)])
    return (agg.select(F.col("_rows").alias("rows"), F.explode(stacked).alias("_c"))
               .select(F.lit(table_name).alias("table_name"),
                       F.col("_c.column_name").alias("column_name"),
                       "rows",
                       F.col("_c.nulls").cast("bigint").alias("nulls"),
                       F.col("_c.approx_distinct").cast("bigint").alias("approx_distinct")))
