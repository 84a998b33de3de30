"""Passages that repeat across documents: near-equal paragraphs and shared runs of words.

A paragraph is a line of at least ``MIN_WORDS`` words.  Paragraphs that share a
band of registers are joined, exact Jaccard similarity on five-word shingles
confirms them, and each connected group keeps its first occurrence by document
and line.  The other occurrences are cut out of their documents.

What is left is searched for runs of at least ``RUN`` words that several documents
share, wherever lines break.  In every ``RUN`` words the ``GRAM``-word block with the
smallest hash is chosen, so documents that share a run share a chosen block.  Around
shared blocks all windows of ``RUN`` words are compared, and neighbouring windows that
repeat are one passage.  The document with the smallest key keeps it.

Nulls have no passages.  Rows that repeat a document id are the same document:
they never remove each other's passages.  A document that consists of repeats keeps
its row, with what is left of its text.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from brickyard.llm.common import hash_words, mix, spaced_words, table
from brickyard.llm.near_duplicates import near_duplicates
from brickyard.llm.pieces import blocks
from brickyard.operators.components import scratch, stored

MIN_WORDS = 25
RUN = 50
GRAM = 25
BLOCK_CHARS = 1_000_000  # texts hashed together
WORD = re.compile(r"[^ \t\n\r\x0b\f]+")  # the words that spaced_words() counts


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, from runs of doubled length."""
    count = max(0, len(hashes) - width + 1)
    result, at, size = np.zeros(count, np.uint64), 0, 1
    while count and size <= width:
        if width & size:
            result = mix(result * np.uint64(0x9E3779B97F4A7C15) + hashes[at:at + count])
            at += size
        hashes = mix(hashes[:-size] * np.uint64(0xD6E8FEB86659FD93) + hashes[size:])
        size *= 2
    return result


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest (``pick``) of every ``width`` consecutive values."""
    count, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:count], values[width - size:width - size + count])


class Words:
    """Word hashes of several texts in one array, with each word's text and number in it."""

    def __init__(self, texts: list[str]):
        words = [spaced_words(t) for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        self.firsts = np.cumsum(counts) - counts
        self.hashes = hash_words([w for text in words for w in text])
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.text)) - self.firsts[self.text]
        self.whole = (counts[self.text] - self.number >= RUN)[:max(0, len(self.text) - RUN + 1)]

    def chosen(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the blocks that are the smallest of some ``RUN`` words of a text."""
        if not self.whole.any():
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        grams, width = rolled(self.hashes, GRAM), RUN - GRAM + 1
        lowest = np.where(self.whole, sliding(grams, width, np.minimum), np.uint64(0))
        lowest = sliding(np.pad(lowest, width - 1), width, np.maximum)
        places = np.flatnonzero((grams == lowest) & (lowest > 0))
        return places, grams[places]

    def around(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows of ``RUN`` words that hold a block at ``places``."""
        starts = places[:, None] - np.arange(RUN - GRAM + 1)
        starts = np.unique(starts[starts >= self.firsts[self.text[places]][:, None]])
        starts = starts[starts < len(self.whole)]
        starts = starts[self.whole[starts]]
        return starts, rolled(self.hashes, RUN)[starts]


def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc, digest, at, gram) of chosen blocks or, with a column ``blocks``, of the windows around those."""
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for a, b in blocks(texts, BLOCK_CHARS):
            words = Words(texts[a:b])
            if "blocks" in batch:
                places, grams = words.around(np.concatenate(
                    [first + np.asarray(at, np.int64) for first, at in zip(words.firsts, batch["blocks"].iloc[a:b])]))
            else:
                places, grams = words.chosen()
            rows = batch.iloc[a + words.text[places]]
            yield pd.DataFrame({"doc": rows["doc"].to_numpy(), "digest": rows["digest"].to_numpy(),
                                "at": words.number[places], "gram": grams.view(np.int64)})


def shared_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, digest, at, n_words, passage_id, kept) per run of words that other documents hold too.

    ``digest`` tells apart the texts of a repeated key; ``at`` counts words from 0.
    """
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    schema = f"doc {docs.schema[key].dataType.simpleString()}, digest long, at long, gram long"
    chosen = stored(texts.mapInPandas(hashed, schema))
    shared = chosen.groupBy("gram").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    held = (chosen.join(shared.select("gram"), "gram").groupBy("doc", "digest")
            .agg(F.collect_set("at").alias("blocks")))
    windows = stored(texts.join(held, ["doc", "digest"]).mapInPandas(hashed, schema))
    firsts = (windows.groupBy("gram").agg(F.min(F.struct("doc", "digest", "at")).alias("first"),
                                          F.max("doc").alias("high")).where("first.doc < high").drop("high"))
    placed = windows.join(firsts, "gram").withColumn("kept", F.col("doc") == F.col("first.doc"))
    order = Window.partitionBy("doc", "digest", "kept").orderBy("at")
    runs = stored(placed.withColumn("stretch", F.col("at") - F.dense_rank().over(order))
                  .groupBy("doc", "digest", "kept", "stretch")
                  .agg(F.min_by("first", "at").alias("first"), F.min("at").alias("at"), F.max("at").alias("last")))
    # A run's first window lies in the run that its first document keeps.
    sources = runs.where("kept").select(F.struct("doc", "digest").alias("source"), F.col("at").alias("low"),
                                        F.col("last").alias("high"), F.xxhash64("doc", "digest", "at").alias("passage_id"))
    return (runs.withColumn("source", F.struct("first.doc", "first.digest")).join(sources, "source")
            .where("first.at between low and high")
            .select("doc", "digest", "at", (F.col("last") - F.col("at") + RUN).alias("n_words"), "passage_id", "kept"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_words: int = MIN_WORDS) -> DataFrame:
    """One row (key, line, passage_id, kept, passage) per occurrence of a repeated paragraph."""
    lines = (docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "passage"))
             .where(F.size(F.split(F.trim("passage"), r"\s+")) >= min_words))
    with scratch(docs.sparkSession) as folder:
        lines = stored(lines.withColumn("id", F.monotonically_increasing_id()), folder)
        groups = near_duplicates(lines, "id", "passage").select("id", "component_id")
        repeated = groups.join(groups.groupBy("component_id").count().where("count > 1"), "component_id")
        found = stored(lines.join(repeated.select("id", "component_id"), "id"))
    first = found.groupBy("component_id").agg(F.min(F.struct("doc", "line")).alias("first"))
    return found.join(first, "component_id").select(
        F.col("doc").alias(key), "line", F.col("component_id").alias("passage_id"),
        (F.struct("doc", "line") == F.col("first")).alias("kept"), "passage")


def without_lines(docs: DataFrame, lines: DataFrame, key: str, text: str, blank: bool = False) -> DataFrame:
    """``docs`` without the ``lines`` that are not kept, or with those ``blank``.

    Lines are told by number and text, since rows that repeat a key may have different texts.
    """
    cuts = lines.where("not kept").groupBy(key).agg(F.collect_set(F.xxhash64("line", "passage")).alias("_cut"))
    parts = F.split(text, "\n")
    if blank:
        parts = F.transform(parts, lambda s, i: F.when(F.array_contains("_cut", F.xxhash64(i, s)), "").otherwise(s))
    else:
        parts = F.filter(parts, lambda s, i: ~F.array_contains("_cut", F.xxhash64(i, s)))
    rest = F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(parts, "\n"))
    return stored(docs.join(cuts, key, "left").withColumn(text, rest).select(*docs.columns))


@F.pandas_udf(StructType().add("line", IntegerType()).add("passage", StringType()))
def excerpt(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
    """The line number and text of a run of words."""
    rows = []
    for text, at, n in zip(texts, starts, lengths):
        words = [m.span() for m in WORD.finditer(text)]
        rows.append((text.count("\n", 0, words[at][0]), text[words[at][0]:words[at + n - 1][1]]))
    return pd.DataFrame(rows, columns=["line", "passage"])


def without_words(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without ``runs`` (first word, words); the larger break beside a run stays."""
    words = [m.span() for m in WORD.finditer(text)]
    for at, end in sorted(((at, at + n) for at, n in runs), reverse=True):
        left, right = text[:words[at][0]], text[words[end - 1][1]:]
        before, after = left.rstrip(" \t\n\r\x0b\f"), right.lstrip(" \t\n\r\x0b\f")
        breaks = left[len(before):], right[:len(right) - len(after)]
        text = before + (max(breaks, key=lambda s: s.count("\n")) if before and after else "") + after
    return text


@F.pandas_udf(StringType())
def trimmed(texts: pd.Series, runs: pd.Series) -> pd.Series:
    return pd.Series([t if r is None else without_words(t, joined([(x["at"], x["n_words"]) for x in r]))
                      for t, r in zip(texts, runs)], dtype=object)


def joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``runs`` (first word, words) with those that overlap made one."""
    result: list[tuple[int, int]] = []
    for at, n in sorted(runs):
        if result and at <= sum(result[-1]):
            first = result.pop()
            at, n = first[0], max(sum(first), at + n) - first[0]
        result.append((at, n))
    return result


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """One row (key, line, passage_id, kept, passage) per occurrence of a repeated passage.

    ``line`` is the line that the passage begins in.
    """
    lines = repeated_lines(docs, key, text, min_words)
    rest = without_lines(docs, lines, key, text, blank=True)
    texts = rest.select(F.col(key).alias("doc"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    runs = (shared_runs(rest, key, text).join(texts, ["doc", "digest"])
            .withColumn("found", excerpt("text", "at", "n_words")))
    return lines.unionByName(runs.select(F.col("doc").alias(key), "found.line", "passage_id", "kept", "found.passage"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a passage that repeats in the documents."""
    return repeated_passages(table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, without the later occurrences of repeated passages."""
    rest = without_lines(docs, repeated_lines(docs), "doc_id", "text")
    runs = (shared_runs(rest).where("not kept").groupBy(F.col("doc").alias("doc_id"), F.col("digest").alias("_digest"))
            .agg(F.collect_set(F.struct("at", "n_words")).alias("_runs")))
    return (rest.withColumn("_digest", F.xxhash64("text")).join(runs, ["doc_id", "_digest"], "left")
            .withColumn("text", F.when(F.col("_runs").isNull(), F.col("text")).otherwise(trimmed("text", "_runs")))
            .select(*docs.columns))
