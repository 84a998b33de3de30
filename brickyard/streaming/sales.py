"""Structured Streaming jobs over arriving sales-line files.

* :func:`stream_clean_sales` appends each arriving line, cleaned by the same
  column rules as the batch load, to a Parquet table.  The file sink's commit
  log and the query checkpoint make it exactly-once: a restart resumes after
  the last committed batch, never losing or repeating a line.
* :func:`stream_daily_revenue` keeps running totals per order date in the
  state store.  There is no watermark: late lines (old order dates) still
  update their day, and the state holds one row per order date, which grows
  with the calendar rather than with the number of lines.  Each micro-batch
  writes the complete totals to a folder named after its batch id, so a
  replayed batch rewrites the same folder instead of counting twice.

Both run with ``trigger(availableNow=True)`` by default: every file present at
start is processed, in as many micro-batches as ``max_files_per_trigger``
allows, and the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.plans.silver import clean_sales_columns
from brickyard.schemas import RAW_SCHEMAS
from brickyard.sources.store import new_run_id

SALES = "crm_sales_details"


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-source path for ``path``: a folder as is, a single file as an exact glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path
    return f"{p.getParent().toString()}/{{{p.getName()}}}"


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Raw sales lines arriving as Parquet files under ``source`` (folder or glob)."""
    return (spark.readStream.schema(RAW_SCHEMAS[SALES])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def stream_clean_sales(spark: SparkSession, source: str, target: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int = 100):
    """Start the cleaning stream; returns the ``StreamingQuery``."""
    cleaned = read_sales_stream(spark, source, max_files_per_trigger).select(*clean_sales_columns())
    writer = (cleaned.writeStream.format("parquet")
              .option("path", target)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, revenue and units per order date (NULL dates are one group)."""
    return lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"))


def stream_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int = 100):
    """Start the daily-totals stream; returns the ``StreamingQuery``."""
    cleaned = read_sales_stream(spark, source, max_files_per_trigger).select(*clean_sales_columns())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{target}/batch={batch_id:012d}/{new_run_id()}")

    writer = (daily_totals(cleaned).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete daily totals written by :func:`stream_daily_revenue`.

    Each micro-batch writes the complete totals into ``batch=<id>/<attempt>``;
    a batch replayed after a restart writes a new attempt beside the old one
    (nothing is overwritten), and any committed attempt of the newest batch
    holds the same totals.
    """
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def children(p):
        return sorted((s.getPath().getName(), s.getPath()) for s in fs.listStatus(p)
                      if s.isDirectory())

    for name, batch in reversed(children(root)):
        if not name.startswith("batch="):
            continue
        attempts = [a for _, a in children(batch) if fs.exists(Path(a, "_SUCCESS"))]
        if attempts:
            return spark.read.parquet(attempts[-1].toString())
    raise FileNotFoundError(f"no committed daily totals under {target}")
