"""Benchmark passages in training documents, found with suffix arrays.

Each block of documents is one shard: its words are numbered by the benchmark's
vocabulary, and the suffixes that start a long enough run of known words are
sorted by their first words.  Every suffix of the test items is looked up by
binary search.  Matches that continue each other are joined, which gives the
longest verbatim matches with their places.  Documents are not shuffled.

The items are sent to the executors in blocks of bounded size, however many
there are.  Nulls and texts without words match nothing.  An item without an id
counts for matches but is not listed; a repeated item is listed once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from brickyard.llm.common import plain_words, table
from brickyard.llm.pieces import blocks

WINDOW = 10
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the words that plain_words() counts
ITEM_BLOCK_BYTES = 32_000_000
SHARD_CHARS = 8_000_000
MATCH = "array<struct<item:string,start:int,item_start:int,length:int>>"


class Items:
    """Test items as one array of word numbers; a zero ends each item."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        numbers, owners, self.names = [], [], []
        lookups: dict[int, list[int]] = {}
        for name, text in items:
            words = plain_words(text)
            if not words:
                continue
            width = min(window, len(words))
            lookups.setdefault(width, []).extend(
                range(len(numbers), len(numbers) + len(words) - width + 1))
            owners += [(len(self.names), len(numbers))] * (len(words) + 1)
            numbers += [self.words.setdefault(w, len(self.words) + 1) for w in words] + [0]
            self.names.append(name)
        self.numbers = np.array(numbers, ">u4")
        self.owners = np.array(owners, np.int64).reshape(-1, 2)
        self.lookups = {width: np.array(at) for width, at in lookups.items()}

    def search(self, texts: list[str]) -> list[list[tuple]]:
        """The longest matches (item, start, item start, length) of each text."""
        numbers, firsts = [], []
        for text in texts:
            firsts.append(len(numbers))
            numbers += [self.words.get(w, 0) for w in plain_words(text)]
            numbers.append(0)
        shard = np.array(numbers, ">u4")
        ends = np.flatnonzero(shard == 0)
        known = ends[np.searchsorted(ends, np.arange(len(shard)))] - np.arange(len(shard))
        found: list[list[tuple]] = [[] for _ in texts]
        for width, tests in self.lookups.items():
            suffixes = np.flatnonzero(known >= width)
            keys = prefixes(shard, suffixes, width)
            order = np.argsort(keys, kind="stable")
            suffixes, keys = suffixes[order], keys[order]
            wanted = prefixes(self.numbers, tests, width)
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            counts = high - low
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            place, test = suffixes[np.repeat(low, counts) + at], np.repeat(tests, counts)
            order = np.lexsort((place, place - test))
            place, test = place[order], test[order]
            fresh = np.append(True, (np.diff(place) != 1) | (np.diff(test) != 1))[:len(place)]
            begin = np.flatnonzero(fresh)
            lengths = np.diff(np.append(begin, len(place))) + width - 1
            doc = np.searchsorted(firsts, place[begin], "right") - 1
            for d, p, t, n in zip(doc.tolist(), place[begin].tolist(), test[begin].tolist(),
                                  lengths.tolist()):
                item, item_first = self.owners[t]
                found[d].append((self.names[item], p - firsts[d], int(t - item_first), n))
        return found


def prefixes(numbers: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` big-endian numbers of each suffix as one comparable value."""
    taken = np.ascontiguousarray(numbers[starts[:, None] + np.arange(width)])
    return taken.view(f"S{4 * width}").reshape(-1)


def matches(items: DataFrame, text: Column, window: int = WINDOW, key: str = "item_id",
            item_text: str = "text") -> Column:
    """All longest matches of ``text`` with the items: item, start, item_start, length in words.

    A match has at least ``window`` words, or all words of a shorter item.
    """
    spark = items.sparkSession
    items = items.select(F.col(key).cast("string").alias("name"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BLOCK_BYTES + 1
    found = [F.array().cast(MATCH)]
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        sent = spark.sparkContext.broadcast(Items([tuple(r) for r in rows], window))
        found.append(searcher(sent)(text))
    return F.concat(*found)


def searcher(sent: Broadcast) -> Callable[[Column], Column]:
    """The function that looks up one block of items."""

    @F.pandas_udf(MATCH)
    def search(texts: pd.Series) -> pd.Series:
        return search_all(texts, sent.value)

    return search


def search_all(texts: pd.Series, items: Items) -> pd.Series:
    texts = texts.fillna("").tolist()
    rows = [row for a, b in blocks(texts, SHARD_CHARS) for row in items.search(texts[a:b])]
    return pd.Series([[dict(zip(("item", "start", "item_start", "length"), m)) for m in row]
                      for row in rows], dtype=object)


@F.pandas_udf(LongType())
def word_count(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: len(plain_words(t))).astype("int64")


@F.pandas_udf(LongType())
def covered(starts: pd.Series, lengths: pd.Series) -> pd.Series:
    """Number of words inside any of the matches."""
    def union(first: np.ndarray, length: np.ndarray) -> int:
        total = reached = 0
        for a, n in sorted(zip(first, length)):
            total += max(0, a + n - max(a, reached))
            reached = max(reached, a + n)
        return int(total)
    return pd.Series([union(a, n) for a, n in zip(starts, lengths)], dtype="int64")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = table(spark, folder, "documents").select(
        "doc_id", word_count("text").alias("n_words"),
        matches(table(spark, folder, "benchmark"), F.col("text")).alias("m"))
    items = F.array_sort(F.array_compact(F.array_distinct("m.item")))
    return found.select(
        "doc_id", "n_words", covered("m.start", "m.length").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("m") > 0).alias("contaminated"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage of ``WINDOW`` words or more.

    Shorter items are left out: their few words also occur in texts that never saw the benchmark.
    """
    long = F.regexp_count("text", F.lit(PLAIN_WORD)) >= WINDOW
    found = docs.withColumn("_m", matches(table(spark, folder, "benchmark").where(long), F.col("text")))
    return found.where(F.size("_m") == 0).select(*docs.columns)
