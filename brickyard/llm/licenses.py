"""Licence notices in texts, by an exact set-similarity join with notice templates.

A text matches a template when a window of consecutive words, ``WINDOW`` times as
long as the template, holds at least ``THRESHOLD`` of the template's distinct words.
Windows run across line breaks, because notices are usually wrapped, and start at
every word.  The template's words are ordered by how many documents hold them,
rarest first: a text that matches must hold one of the first few (prefix filter)
and enough of the template's words in all.  Texts that pass are compared window by window.  Names
of licences are searched besides, as phrases of consecutive words.

Nulls count as empty texts, which have no words and no labels.  Repeated rows are scanned each,
an empty table gives an empty result, and time is in proportion to a text's length.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.common import plain_words, table

THRESHOLD = 0.8
WINDOW = 1.5  # room for comment marks and inserted words
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# First sentences of public licence notices.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this "
              "file except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """Number of rows of ``docs`` (text) that hold each of ``words``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words.intersection(plain_words(text)))
        yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    rows = docs.mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    return {bytes(word): n for word, n in rows}


def most_shared(places: list[tuple[int, bytes]], span: int) -> int:
    """Most distinct words in any ``span`` consecutive word numbers of ``places``, which ascend."""
    inside: deque[tuple[int, bytes]] = deque()
    counts: Counter[bytes] = Counter()
    most = 0
    for at, word in places:
        inside.append((at, word))
        counts[word] += 1
        while inside[0][0] <= at - span:
            gone = inside.popleft()[1]
            counts[gone] -= 1
            if not counts[gone]:
                del counts[gone]
        most = max(most, len(counts))
    return most


class Templates:
    """Templates as word sets, with an index of the words a matching text cannot all lack."""

    def __init__(self, texts: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.sets = {label: set(plain_words(text)) for label, text in texts.items()}
        self.spans = {label: math.ceil(WINDOW * len(plain_words(text))) for label, text in texts.items()}
        self.needed = {label: math.ceil(threshold * len(s) - 1e-9) for label, s in self.sets.items()}
        self.index: dict[bytes, list[str]] = {}
        for label, words in self.sets.items():
            ordered = sorted(words, key=lambda w: (frequency.get(w, 0), w))
            for word in ordered[:len(words) - self.needed[label] + 1]:
                self.index.setdefault(word, []).append(label)

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Best containment of each template that some window of a text's words meets."""
        distinct = set(words)
        candidates = {label for w in self.index.keys() & distinct for label in self.index[w]}
        found = {}
        for label in candidates:
            wanted = self.sets[label]
            if len(wanted & distinct) >= self.needed[label]:
                places = [(i, w) for i, w in enumerate(words) if w in wanted]
                shared = most_shared(places, self.spans[label])
                if shared >= self.needed[label]:
                    found[label] = shared / len(wanted)
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(word number, label) of every place where a phrase's words are consecutive."""
    line = b" " + b" ".join(words) + b" "
    starts: list[int] = []  # of each word, worked out when a phrase is found
    places = []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            starts = starts or list(accumulate((len(w) + 1 for w in words), initial=0))
            places.append((bisect_left(starts, at), label))
            at = line.find(wanted, at + 1)
    return places


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
         templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row of ``docs``: phrase places, labels, and score, the best containment (1 for a phrase)."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    vocabulary = {w for t in templates.values() for w in plain_words(t)}
    known = Templates(templates, word_frequencies(rows.select("text"), vocabulary), threshold)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value in batch["text"]:
                words = plain_words(value)
                places = phrase_places(words, phrases)
                notices = known.match(words)
                starts, base = [p for p, _ in places], {label for _, label in places}
                out.append((len(words), len(places), min(starts, default=None),
                            max(starts, default=None), ",".join(sorted(base)),
                            ",".join(sorted(base | notices.keys())),
                            1.0 if base else max(notices.values(), default=0.0)))
            frame = pd.DataFrame(out, columns=["n_words", "n_base", "first_word", "last_word",
                                               "base_labels", "labels", "score"])
            frame = frame.astype({"first_word": "Int64", "last_word": "Int64"})
            frame.insert(0, "key", batch["key"].to_numpy())
            yield frame

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, n_words long, n_base long, first_word long, "
                            "last_word long, base_labels string, labels string, score double"
                            ).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan(table(spark, folder, "documents"))
