"""Feed readers with declared schemas.

A feed is read either from Parquet (columns matched by name, then cast to the
declared types) or from comma-separated text with one header line and
double-quoted fields (columns matched by position).  Text is read as strings
and typed with ``try_cast`` and the strict date parser, so one bad value
becomes NULL and is counted instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.functions.dates import failed_date_text, is_present_text, parse_date_text
from brickyard.schemas import DATE_TEXT_COLUMNS, RAW_SCHEMAS, SIDE_SCHEMAS

FORMATS = ("parquet", "csv")


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of feed ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"feed is missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_from_text(text: Column, data_type: T.DataType) -> Column:
    """Convert a text field to ``data_type``; values that do not convert become NULL."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return parse_date_text(F.trim(text))
    return F.trim(text).try_cast(data_type)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType,
                  multi_line: bool = False) -> DataFrame:
    """Read a comma-separated feed as text, one string column per declared column.

    Fields are matched by position; the header line is skipped.  ``\\N`` marks
    NULL; an empty field stays an empty text.  Lines end at LF only, so a CR
    before it stays on the last field (the cleaning removes it where needed).
    ``multi_line`` allows quoted fields that contain line breaks; it is off by
    default because it stops Spark from splitting a large file across tasks; such feeds
    should be delivered as folders of files that one task can read.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    reader = (spark.read.schema(text_schema)
              .option("header", True)
              .option("quote", '"')
              .option("escape", '"')
              .option("nullValue", "\\N")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "PERMISSIVE"))
    if multi_line:
        reader = reader.option("multiLine", True)
    else:
        reader = reader.option("lineSep", "\n")
    return reader.csv(path)


def type_text_feed(text_df: DataFrame, schema: T.StructType) -> tuple[DataFrame, Column]:
    """Type a text feed; also return a per-row count of values that failed typing."""
    typed = [typed_from_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    failed_flags = [
        (is_present_text(F.col(f.name)) & typed_from_text(F.col(f.name), f.dataType).isNull())
        .cast("int")
        for f in schema.fields if not isinstance(f.dataType, T.StringType)
    ]
    failures = sum(failed_flags, F.lit(0)) if failed_flags else F.lit(0)
    out = text_df.select(*typed, failures.alias("_failed_values"))
    return out, F.col("_failed_values")


def spread(df: DataFrame) -> DataFrame:
    """Spread a coarsely split input over the cluster's cores.

    A feed delivered as a few large unsplittable pieces (one Parquet row
    group, one compressed text file) is read by as many tasks as pieces; when
    that is fewer than the cores available, the rows are redistributed
    round-robin so parsing, cleaning and writing run on every core.  Inputs
    that already have enough splits - the normal case for large feeds - are
    left as they are, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
              multi_line: bool = False) -> DataFrame:
    """Read raw feed ``name`` with its declared schema, plus ``_failed_values``.

    ``_failed_values`` counts the row's values that were present in the feed
    but could not be typed, including date texts that the cleaning will type
    later (the raw layer keeps those as text).
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown feed format {fmt!r}; expected one of {FORMATS}")
    schema = RAW_SCHEMAS[name]
    path = feed_path(root, name, fmt)
    if fmt == "parquet":
        df = conform(spread(spark.read.parquet(path)), schema)
        typing_failures = F.lit(0)
    else:
        df, typing_failures = type_text_feed(
            spread(read_csv_text(spark, path, schema, multi_line)), schema)
    date_texts = DATE_TEXT_COLUMNS.get(name, ())
    late = sum((failed_date_text(c).cast("int") for c in date_texts), F.lit(0))
    cols = [F.col(f.name) for f in schema.fields]
    return df.select(*cols, (typing_failures + late).cast("bigint").alias("_failed_values"))


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
             multi_line: bool = False) -> DataFrame:
    """Read raw feed ``name`` with its declared schema only."""
    return read_feed(spark, root, name, fmt, multi_line).drop("_failed_values")


def read_side_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table delivered beside the feeds with its declared schema."""
    return conform(spread(spark.read.parquet(feed_path(root, name))), SIDE_SCHEMAS[name])
