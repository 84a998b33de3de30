"""Token totals for every context limit, from an exact histogram of document lengths.

Documents are counted by encoded length.  Sums over the histogram from its long
end then answer, for each length taken as a context limit, how many documents
are longer and how many tokens remain when longer ones are cut there.  The sums
run over stretches of lengths and then within each, so no task holds them all.

Nulls count as empty texts, which have only the begin and end tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import table
from brickyard.llm.pieces import blocks, default_model
from brickyard.operators.components import cut

STRETCH = 1024


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Number of tokens of ``text``, begin and end included."""
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))
        for texts in batches:
            texts = texts.fillna("").tolist()
            yield pd.Series([len(ids) + 2 for a, b in blocks(texts)
                             for ids in model.encode(texts[a:b], num_threads=1)], dtype="int64")

    return count(text)


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per length, with totals for that length as the context limit.

    documents: of this length; longer: of a greater length; quantile: share of
    documents of at most this length; truncated_tokens: all tokens when each
    document is cut at this length; lost_tokens: those cut off.
    """
    counts = cut(lengths.groupBy(F.col(length).alias("n_tokens")).agg(F.count("*").alias("documents"))
                 .withColumn("stretch", F.floor(F.col("n_tokens") / STRETCH)))
    tokens = F.col("documents") * F.col("n_tokens")
    stretches = counts.groupBy("stretch").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    after = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = stretches.select(
        "stretch", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
        F.sum("d").over(whole).alias("d_all"), F.sum("t").over(whole).alias("t_all"))
    within = (Window.partitionBy("stretch").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    longer = F.col("d_after") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    beyond = F.col("t_after") + F.coalesce(F.sum(tokens).over(within), F.lit(0))
    lost = F.col("beyond") - F.col("longer") * F.col("n_tokens")
    return (counts.join(stretches, "stretch")
            .select("n_tokens", "documents", longer.alias("longer"), beyond.alias("beyond"),
                    "d_all", "t_all")
            .select("n_tokens", "documents", "longer", (1 - F.col("longer") / F.col("d_all")).alias("quantile"),
                    (F.col("t_all") - lost).alias("truncated_tokens"), lost.alias("lost_tokens")))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    docs = table(spark, folder, "documents")
    return length_histogram(docs.select(
        token_count(spark, F.col("text"), default_model()).alias("n_tokens")))
