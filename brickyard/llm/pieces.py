"""SentencePiece encoding by vectorised merge rounds, and decoding.

The texts of a batch are split into words (a run of word marks and what follows
it; no piece of the model reaches over that border) and each distinct word is
encoded once.  Words are split further between characters that stand side by side in no
piece, so texts without spaces are no single long word.  All words lie in one flat
array of symbols.  In each round every word finds its pair of lowest rank and merges that
pair's occurrences from the left; the arrays are compacted, and words without a pair left
drop out.  Where a merge makes a pair that ranks before the current one, the word's later
occurrences wait for the next round, as they would in a one-by-one encoder.  Only pairs
that a merge changed are looked up again.

Nulls count as empty texts; an empty text has only the begin and end ids.  Repeated rows
are encoded each, an empty table gives an empty result.  Only the columns named are read, so
others may have any name.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import table

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
NO_PAIR = np.iinfo(np.int64).max
BATCH_CHARS = 500_000
KNOWN_CHARS = 3_000_000  # characters of encoded words kept for later texts, in about 80 MB
CHARACTERS = 0x110000


class PairTable:
    """Hash table from integer keys to row numbers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.rows = np.zeros(len(self.keys), np.int64)
        left, slots = np.arange(len(keys)), self._slots(keys)
        while len(left):
            free = self.keys[slots[left]] == -1
            self.keys[slots[left[free]]], self.rows[slots[left[free]]] = keys[left[free]], left[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is unknown."""
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.rows[slots], -1)
        left = np.flatnonzero((held != keys) & (held != -1))
        while len(left):
            slots[left] = (slots[left] + 1) % len(self.keys)
            held = self.keys[slots[left]]
            same = held == keys[left]
            found[left[same]] = self.rows[slots[left[same]]]
            left = left[~same & (held != -1)]
        return found


class PieceEncoder:
    """Encodes texts with a byte-pair model that falls back to bytes."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = size = len(model)
        special = [i for i in range(size) if model.is_control(i) or model.is_unknown(i)
                   or model.is_byte(i) or model.is_unused(i)]
        names = {model.id_to_piece(i): i for i in sorted(set(range(size)) - set(special))}
        if any(MARK in name.lstrip(MARK) for name in names):
            raise ValueError("the model has pieces that reach over a word border")
        # Characters without a piece follow the pieces.
        self.symbols = np.arange(CHARACTERS) + size
        for name, piece in names.items():
            if len(name) == 1:
                self.symbols[ord(name)] = piece
        self.base = size + CHARACTERS
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        neighbours = {ord(a) * CHARACTERS + ord(b) for name in names for a, b in zip(name, name[1:])}
        self.neighbours = PairTable(np.array(sorted(neighbours), np.int64))
        scores = sorted({-model.get_score(i) for i in names.values()})
        rank_of = {score: rank for rank, score in enumerate(scores)}
        pairs = []
        for name, piece in names.items():
            for at in range(1, len(name)):
                left, right = names.get(name[:at]), names.get(name[at:])
                if left is not None and right is not None:
                    pairs.append((left * self.base + right, rank_of[-model.get_score(piece)], piece))
        keys, ranks, merged = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        self.pairs = PairTable(keys)
        # The last entry is that of unknown pairs, which have row number -1.
        self.ranks, self.merged = np.append(ranks, NO_PAIR), np.append(merged, 0)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NO_PAIR where the model has none."""
        rows = self.pairs.find(left * self.base + right)
        return self.ranks[rows], self.merged[rows]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, as little-endian 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        apart = np.append(True, (owner[1:] != owner[:-1])
                          | (self.neighbours.find(codes[:-1] * CHARACTERS + codes[1:]) < 0))
        owner, word = owner[apart], np.cumsum(apart) - 1
        symbol = self.symbols[codes]
        ranks, merged = self._look_up(symbol, np.append(symbol[1:], 0))
        ranks[np.append(apart[1:], True)] = NO_PAIR
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            active = lowest != NO_PAIR
            done.append((word[~active], symbol[~active]))
            symbol, word, ranks, merged, lowest = (x[active] for x in (symbol, word, ranks, merged, lowest))
            if not len(symbol):
                break
            hit = self._leftmost(ranks == lowest)
            # What the merge at i makes with its neighbours, before later ones are merged.
            at = np.flatnonzero(hit)
            before = np.maximum(at - 1, 0)
            after_merge = np.append(False, hit[:-1])
            left = np.where(after_merge[before], merged[np.maximum(at - 2, 0)], symbol[before])
            inner = (at > 0) & (word[before] == word[at])
            after = np.minimum(at + 2, len(symbol) - 1)
            outer = (at + 2 < len(symbol)) & (word[after] == word[at])
            rank_left, made_left = self._look_up(left, merged[at])
            rank_right, made_right = self._look_up(merged[at], symbol[after])
            rank_left[~inner], rank_right[~outer] = NO_PAIR, NO_PAIR
            early = (rank_left <= ranks[at]) | (rank_right <= ranks[at])
            if early.any():
                first = np.full(int(word[-1]) + 1, len(symbol))
                np.minimum.at(first, word[at[early]], at[early])
                merges = at <= first[word[at]]
                hit[at[~merges]] = False
                at, inner, outer = at[merges], inner[merges], outer[merges]
            symbol[at] = merged[at]
            keep = ~np.append(False, hit[:-1])
            place = np.cumsum(keep) - 1
            symbol, word, ranks, merged = (x[keep] for x in (symbol, word, ranks, merged))
            changed = place[at]
            changed = np.unique(np.concatenate([changed, changed[inner] - 1]))
            ranks[changed], merged[changed] = self._look_up(symbol[changed],
                                                            symbol[np.minimum(changed + 1, len(symbol) - 1)])
            ends = np.append(word[1:] != word[:-1], True)
            ranks[changed[ends[changed]]] = NO_PAIR
        parts, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(parts, kind="stable")
        return self._packed(owner[parts[order]], ids[order], len(words))

    def _packed(self, owner: np.ndarray, ids: np.ndarray, words: int) -> list[bytes]:
        """The ids of each word as bytes, characters without a piece as their UTF-8 bytes' pieces."""
        if len(rest := np.flatnonzero(ids >= self.size)):
            spelled = [[self.bytes[b] for b in chr(i).encode("utf-8", "replace")]
                       for i in (ids[rest] - self.size).tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[rest] = [len(s) for s in spelled]
            owner, ids, lone = np.repeat(owner, sizes), np.repeat(ids, sizes), np.repeat(ids >= self.size, sizes)
            ids[lone] = [i for s in spelled for i in s]
        ends = (4 * np.searchsorted(owner, np.arange(words + 1))).tolist()
        packed = ids.astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    @staticmethod
    def _leftmost(hit: np.ndarray) -> np.ndarray:
        """Of hits next to each other, every second one from the left."""
        if not (hit[1:] & hit[:-1]).any():
            return hit
        position = np.arange(len(hit))
        last_miss = np.maximum.accumulate(np.where(hit, -1, position))
        return hit & ((position - last_miss) % 2 == 1)

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, between the begin and end ids, as little-endian 32-bit integers."""
        split = [WORD.findall(self.model.normalize(t)) if t else [] for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
            new = list({w for words in split for w in words})
        if new:
            self.known.update(zip(new, self.encode_words(new), strict=True))
            self.known_chars += sum(map(len, new))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in split]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, between the begin and end ids."""
        return [np.frombuffer(ids, "<u4").tolist() for ids in self.encode_packed(texts)]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def blocks(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` characters each, so memory stays bounded."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


@functools.cache
def worker_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a Python worker, which keeps it from task to task."""
    return PieceEncoder(model_file)


def _encoded(docs: DataFrame, model_file: str, text: str, result: str, name: str,
             build: Callable[[list[bytes], list[str]], pd.DataFrame]) -> DataFrame:
    """``docs`` with a struct ``name`` that ``build`` makes of the packed ids and the decoded texts."""
    docs.sparkSession.sparkContext.addFile(model_file)
    file = os.path.basename(model_file)

    @F.pandas_udf(result)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(SparkFiles.get(file))
        for batch in batches:
            texts = batch.fillna("").tolist()
            for a, b in blocks(texts):
                ids = encoder.encode_packed(texts[a:b])
                yield build(ids, [encoder.decode(np.frombuffer(i, "<u4").tolist()) for i in ids])

    return docs.withColumn(name, run(F.col(text)))


def encode_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``, the text that they decode to; columns of these names are replaced.

    ``model_file`` is a path on the driver; Spark ships the file to the executors.
    """
    def build(ids: list[bytes], decoded: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"ids": pd.Series([np.frombuffer(i, "<i4") for i in ids], dtype=object),
                             "decoded": pd.Series(decoded, dtype=object)})

    found = _encoded(docs, model_file, text, "ids array<int>, decoded string", "_pieces", build)
    return found.withColumns({c: F.col(f"_pieces.{c}") for c in ("ids", "decoded")}).drop("_pieces")


def encoding_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``encoding``: n_tokens, and SHA-256 digests of the ids and of the decoded text.

    The ids are hashed as little-endian unsigned 32-bit integers, where they are made.
    """
    def build(ids: list[bytes], decoded: list[str]) -> pd.DataFrame:
        return pd.DataFrame({"n_tokens": pd.Series([len(i) // 4 for i in ids], dtype="int64"),
                             "ids_sha256": pd.Series([hashlib.sha256(i).hexdigest() for i in ids], dtype=object),
                             "decoded_sha256": pd.Series([hashlib.sha256(d.encode()).hexdigest() for d in decoded],
                                                         dtype=object)})

    return _encoded(docs, model_file, text, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    "encoding", build)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoding_digests(table(spark, folder, "documents"), default_model()).select("doc_id", "encoding.*")
