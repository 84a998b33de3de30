"""Cleans a corpus in stages; each stage works on what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir, warehouse_root
from brickyard.llm import contamination, language, near_duplicates, passages, pieces
from brickyard.llm.common import table


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids, with the text that the ids decode to."""
    return pieces.encode_decode(docs, pieces.default_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", language.with_language),
    ("near_duplicates", near_duplicates.one_per_group),
    ("repeated_passages", passages.without_repeats),
    ("decontamination", contamination.without_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents.

    Each stage's result is a table in a new folder below the session's shared
    checkpoint folder.
    """
    root = f"{ensure_checkpoint_dir(spark, warehouse_root(spark))}/corpus-{uuid.uuid4()}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
