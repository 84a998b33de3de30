"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with the counts of
the byte that followed.  A text's score under a language is its exact code
length: a byte unseen in its context costs the escape probability and is coded
one order lower, down to a uniform byte.  The counts are frozen after training.

Nulls and texts without a letter are ``und`` with score 0; a text gets the
language with the shortest code, the first by name on a tie.  If no labelled row
exists, every text is ``und``.  Repeated rows are predicted alike, and an empty table gives an
empty result.  As a filter, texts are dropped too whose shortest code is far longer than those
of labelled texts: they are in no learned language.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import table
from brickyard.llm.pieces import blocks

UNDETERMINED = "und"
ORDER = 3  # bytes of context
BLOCK_CHARS = 300_000
MARGIN = 3.0  # the limit, in code lengths that 99% of them do not exceed


def windows(data: np.ndarray, width: int) -> np.ndarray:
    """Each run of ``width`` bytes as one integer, by its last byte; the text is preceded by zeros."""
    padded = np.concatenate([np.zeros(width - 1, np.uint32), data.astype(np.uint32)])
    out = np.zeros(len(data), np.uint32)
    for i in range(width):
        out = (out << np.uint32(8)) | padded[i:i + len(data)]
    return out


def byte_runs(texts: list[str]) -> np.ndarray:
    """Each run of ORDER + 1 bytes of the texts, as one integer."""
    return np.concatenate([windows(np.frombuffer(t.lower().encode("utf-8", "replace"), np.uint8), ORDER + 1)
                           for t in texts])


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``grams`` in order, each with the sum of its counts."""
    known, place = np.unique(grams, return_inverse=True)
    return known, np.bincount(place, counts, len(known)).astype(np.int64)


class ContextTree:
    """Byte counts per context of one language, as sorted arrays per order."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """From runs of ORDER + 1 bytes with their counts; shorter runs are their ends."""
        self.levels = []
        for width in range(1, ORDER + 2):
            known, n = summed(grams & np.uint32((1 << 8 * width) - 1), counts)
            contexts, first = np.unique(known >> np.uint32(8), return_index=True)
            totals = np.add.reduceat(n, first)
            kinds = np.diff(np.append(first, len(known)))
            self.levels.append((known, n, contexts, totals, kinds))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each run of ORDER + 1 bytes, given those before it."""
        bits = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for width in range(ORDER + 1, 0, -1):
            known, counts, contexts, totals, kinds = self.levels[width - 1]
            gram = grams[open_] & np.uint32((1 << 8 * width) - 1)
            context = gram >> np.uint32(8)
            c = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            seen = contexts[c] == context
            g = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            found = known[g] == gram
            whole = totals[c] + kinds[c]
            bits[open_] += np.where(found, np.log2(whole / counts[g]),
                                    np.where(seen, np.log2(whole / kinds[c]), 0.0))
            open_ = open_[~found]
        bits[open_] += 8.0
        return bits


def lettered(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """lang, gram and n: how often each run of bytes occurs in the texts of a language."""
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for rows in batches:
        for lang, group in rows.groupby("lang")["text"]:
            texts = group.tolist()
            for a, b in blocks(texts, BLOCK_CHARS):
                grams, n = np.unique(byte_runs(texts[a:b]), return_counts=True)
                if lang in found:
                    grams, n = summed(np.append(found[lang][0], grams), np.append(found[lang][1], n))
                found[lang] = grams, n
    for lang, (grams, n) in found.items():
        yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})


def _packed(counts: pd.DataFrame) -> pd.DataFrame:
    """The counts of one language in one row."""
    packed = pickle.dumps((counts["gram"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64)))
    return pd.DataFrame({"lang": [counts["lang"].iloc[0]], "counts": [zlib.compress(packed, 1)]})


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, ContextTree]:
    """A context tree per language from all labelled texts.

    The texts are counted on the executors.  The driver receives a number for each different run of
    bytes, of which a language has few, however many texts there are.
    """
    rows = labelled.where(lettered(text) & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"),
                                                                           F.col(text).alias("text"))
    counts = (rows.mapInPandas(_counted, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .groupBy("lang").applyInPandas(_packed, "lang string, counts binary").collect())
    return {r.lang: ContextTree(*pickle.loads(zlib.decompress(r.counts))) for r in sorted(counts)}


def classify(texts: list[str], trees: dict[str, ContextTree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and shortest code in bits per byte of each non-empty text.

    The score is the winner's share of the probability, with the code lengths
    taken per byte over a stretch of at most 50 bytes.
    """
    encoded = [np.frombuffer(t.lower().encode("utf-8", "replace"), np.uint8) for t in texts]
    sizes = np.array([len(t) for t in encoded])
    starts = np.cumsum(sizes) - sizes
    grams, place = np.unique(np.concatenate([windows(t, ORDER + 1) for t in encoded]),
                             return_inverse=True)
    names = list(trees)
    bits = np.stack([np.add.reduceat(trees[n].code_lengths(grams)[place], starts) for n in names])
    best = bits.argmin(axis=0)
    excess = (bits - bits.min(axis=0)) / sizes * np.minimum(sizes, 50)
    return np.array(names, object)[best], 1.0 / np.exp2(-excess).sum(axis=0), bits.min(axis=0) / sizes


def _finder(docs: DataFrame, trees: dict[str, ContextTree], text: str) -> Column:
    """lang_pred, score and bits, the shortest code in bits per byte, of a text; bits are null without letters."""
    model = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the different runs of bytes

    @F.pandas_udf("lang_pred string, score double, bits double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "bits": np.nan}, index=range(len(texts)))
            usable = np.flatnonzero(texts.notna()) if model.value else []
            chosen = texts.iloc[usable].tolist()
            for a, b in blocks(chosen, BLOCK_CHARS):
                for column, values in enumerate(classify(chosen[a:b], model.value)):
                    out.iloc[usable[a:b], column] = values
            yield out

    return predict(F.when(lettered(text), F.col(text)))


def code_limit(labelled: DataFrame, trees: dict[str, ContextTree], text: str = "text", lang: str = "lang") -> float:
    """Bits per byte far above those of ``labelled`` rows, which should not be trained on; infinite without any.

    All rows count.  Their bits are rounded to thousandths, so that few different values are ranked.
    """
    rows = labelled.where(lettered(text) & F.col(lang).isNotNull())
    bits = rows.select(F.round(_finder(labelled, trees, text)["bits"], 3).alias("bits"))
    usual = bits.agg(F.percentile("bits", F.lit(0.99))).first()[0]
    return np.inf if usual is None or np.isnan(usual) else MARGIN * usual


def identify(docs: DataFrame, trees: dict[str, ContextTree], text: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score added (replaced where they exist)."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*kept, _finder(docs, trees, text).alias("_found"))
            .select(*kept, "_found.lang_pred", "_found.score"))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept out of training: a quarter of the keys, by checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that are not held out."""
    docs = table(spark, folder, "documents")
    trees = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), trees).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the labelled languages, as they are; without any label, all that have letters."""
    trees = train(docs.where(~held_out()))
    if not trees:
        return docs.where(lettered("text"))
    limit = code_limit(docs.where(held_out()), trees)
    found = docs.withColumn("_found", _finder(docs, trees, "text"))
    return found.where(F.col("_found.bits") <= limit).select(*docs.columns)
