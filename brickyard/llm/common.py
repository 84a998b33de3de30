"""Helpers shared by the corpus operators: words, hashes and stored tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Bytes other than digits, ASCII letters and those of non-ASCII characters end a word.
_ALPHANUMERIC = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32
                      for b in range(256)).lower()


def spaced_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_ALPHANUMERIC).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    if not words:
        return np.empty(0, np.uint64)
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    return pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[codes]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Fewer words form one shingle together; no words give an empty set.
    """
    hashes = hash_words(words)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    rolled = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(rolled)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
