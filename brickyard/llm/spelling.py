"""Spelling variants of frequent words, by letter counts in blocks.

Two words are near when one inserted, deleted or replaced character turns one into the
other.  Such words agree in their first or in their second half, half of the shorter
word's length each, so only words of equal or neighbouring lengths that share a half
are compared.  They meet in blocks of bounded size: small groups share a block, and a
large group is dealt over several, each pair of which is compared by a task of its own.

In a block the letter counts of all words form a matrix.  Its product with its
transpose gives the squared distances of all pairs; one edit changes them by at most
two, and the pairs that pass are compared letter by letter.

A word's form is its most frequent near word, if that is much more frequent; following
forms to the end leads to its root.

Nulls have no words; repeated rows count repeatedly; an empty table, or one without
frequent words, gives an empty result.  A word of any length counts whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.components import cut

MIN_LENGTH = 7  # shorter words have too many near words that are no variants
MIN_COUNT = 2
RATIO = 10  # a form occurs at least this many times as often
BLOCK_WORDS = 512  # words of a block, on average
BLOCK_CHARS = 1_000_000  # characters of a block, where words are very long
BROADCAST_LENGTHS = 100_000  # word lengths take some 50 bytes each
COUNTER_WORDS = 100_000  # distinct words counted before they are passed on
BINS = 61  # letters are counted modulo this; letters that share a bin only add pairs to compare
PAIRS = 50_000  # pairs compared at once


def lower_words(text: str | None, least: int) -> list[str]:
    """Runs of at least ``least`` Latin letters, with A-Z in lower case."""
    return re.findall(f"[a-zÀ-ÿ]{{{least},}}", text.encode("utf-8", "replace").lower().decode()
                      ) if text else []


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts and how often they occur, rare ones left out."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                found.update(lower_words(value, min_length))
                if len(found) > COUNTER_WORDS:
                    yield pd.DataFrame(found.items(), columns=["word", "n"], dtype=object)
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"], dtype=object)

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def one_edit(short: np.ndarray, long: np.ndarray, length: int) -> np.ndarray:
    """Which rows differ by one edit; ``short`` holds words of ``length``, ``long`` of that or one more."""
    head, tail = short == long[:, :length], short == long[:, long.shape[1] - length:]
    same_start = np.logical_and.accumulate(head, axis=1).sum(1)
    same_end = np.logical_and.accumulate(tail[:, ::-1], axis=1).sum(1)
    # Of equally long words all but one letter agree, of others all of the shorter.
    least = length - (long.shape[1] == length)
    return (same_start + same_end >= least) & (same_start < long.shape[1])


def near_pairs(words: list[str], length: int, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of near words that share a key, the shorter of ``length`` and the other of at most one more.

    Each pair is found once: words that share the first half are left to the group of that half.
    ``keys`` are positive for first and negative for second halves.
    """
    sizes = np.array([len(w) for w in words])
    codes = np.array(words, dtype=f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    counts = np.zeros((len(words), BINS), np.float32 if length < 2000 else np.float64)
    np.add.at(counts, (np.repeat(np.arange(len(words)), sizes), codes[codes > 0] % BINS), 1)
    squares = (counts * counts).sum(1)
    shorter = np.flatnonzero(sizes == length)
    for size in (length, length + 1):
        others = np.flatnonzero(sizes == size)
        distance = squares[shorter, None] + squares[others] - 2 * counts[shorter] @ counts[others].T
        close = (distance <= 2) & (keys[shorter, None] == keys[others])
        if size == length:
            close = np.triu(close, 1)
        left, right = np.nonzero(close)
        for at in range(0, len(left), PAIRS):
            a, b = shorter[left[at:at + PAIRS]], others[right[at:at + PAIRS]]
            short, long = codes[a, :length], codes[b, :size]
            again = (keys[a] < 0) & (short[:, :length // 2] == long[:, :length // 2]).all(1)
            good = one_edit(short, long, length) & ~again
            yield a[good], b[good]


def _halves(word: Column, length: Column) -> list[Column]:
    """Keys of the groups of words of ``length`` and one more that ``word`` belongs to."""
    half = F.floor(length / 2).cast("int")
    first = F.xxhash64(F.substring(word, F.lit(1), half))
    second = F.xxhash64(F.substring(word, F.length(word) - length + half + 1, length))
    return [F.struct(length.alias("length"), key.alias("half"))
            for key in (F.shiftrightunsigned(first, 1), -F.shiftrightunsigned(second, 1) - 1)]


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, n_best, best) per word of ``counts`` (word, n) and task that found near words.

    ``near`` is their number, ``best`` the most frequent (the first in character order among
    equals) and ``n_best`` its count.
    """
    size = F.length("word")
    placed = (counts.select("word", "n", F.explode(F.array(*_halves(F.col("word"), size),
                                                           *_halves(F.col("word"), size - 1))).alias("k"))
              .select("word", "n", "k.*"))
    lengths = (counts.groupBy(size.alias("length")).agg(F.count("*").alias("words")))
    limit = F.greatest(F.lit(2), F.least(F.lit(BLOCK_WORDS), F.lit(BLOCK_CHARS) / F.col("length")))
    # Every word is in two groups of its length and in two of the length below.
    blocks = lengths.select("length", F.ceil(4 * F.col("words") / limit).alias("blocks"), limit.alias("room"))
    blocks = cut(blocks)  # a row per word length
    blocks = F.broadcast(blocks) if blocks.count() <= BROADCAST_LENGTHS else blocks
    placed = placed.join(blocks, "length").withColumn("block", F.pmod(F.xxhash64("half"), "blocks"))
    parts = (placed.groupBy("length", "block")
             .agg(F.ceil(F.count("*") / (2 * F.first("room"))).alias("parts")))
    part = F.pmod(F.xxhash64("word"), "parts")
    dealt = (placed.join(parts, ["length", "block"]).withColumn("part", part)
             .select("word", "n", "length", "half", "block", "part",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
             .select("word", "n", "length", "half", "block", "part",
                     F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        words, n, part = rows["word"].tolist(), rows["n"].to_numpy(), rows["part"].to_numpy()
        across = rows["low"].iloc[0] != rows["high"].iloc[0]
        found: dict[int, list] = {}
        for left, right in near_pairs(words, int(rows["length"].iloc[0]), rows["half"].to_numpy()):
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                if not across or part[a] != part[b]:
                    for one, other in ((a, b), (b, a)):
                        rank = (-n[other], words[other])
                        entry = found.setdefault(one, [0, rank])
                        entry[0] += 1
                        entry[1] = min(entry[1], rank)
        return pd.DataFrame([(words[i], near, -rank[0], rank[1]) for i, (near, rank) in found.items()],
                            columns=["word", "near", "n_best", "best"])

    return (dealt.groupBy("length", "block", "low", "high")
            .applyInPandas(compare, "word string, near long, n_best long, best string"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word reached by following forms.

    Each pass doubles the way followed.  A form is more frequent than its word, so ways
    end, after a number of words that grows with the logarithm of the counts.
    """
    ways = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut(ways.join(onward, "root", "left")
                     .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", "root")


def variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per row of ``counts`` (word, n), whose words are distinct.

    ``form`` is the most frequent near word if it occurs at least ``ratio`` times as often,
    ``root`` the word that forms lead to, the word itself without a form.
    """
    counts = cut(counts.select("word", "n"))
    none = counts.select("word", "n", F.lit(0).cast("long").alias("near"), F.lit(None).cast("long").alias("n_best"),
                         F.lit(None).cast("string").alias("best"))
    near = near_words(counts).select("word", F.lit(None).cast("long").alias("n"), "near", "n_best", "best")
    rank = F.when(F.col("best").isNotNull(), F.struct((-F.col("n_best")).alias("n"), F.col("best").alias("word")))
    is_form = F.col("best.n") <= -ratio * F.col("n")
    found = cut(none.unionByName(near).groupBy("word")
                .agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min(rank).alias("best"))
                .select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                        F.when(is_form, -F.col("best.n")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Frequent words of all texts with the words that they are probably variants of."""
    return variants(word_counts(docs, text))
