"""Spelling variants against a comparison of all pairs. All words here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from brickyard.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    links = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(links[w]), counts.get(form[w])) for w, n in counts.items()}


def vocabulary() -> dict[str, int]:
    """Few letters, so that many words are near each other; chains of forms; letters beyond ASCII."""
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 11))): rng.choice([2, 3, 30, 400]) for _ in range(700)}
    words |= {"quietest": 5000, "quietes": 500, "quiees": 50, "quietet": 50, "wwwwwwwww": 9, "wwwwwwww": 90,
              "x" * 3000: 50, "x" * 3001: 5, "x" * 2999 + "y": 500}
    return {w: n for w, n in words.items() if len(w) >= 7}


@pytest.mark.parametrize("room", [512, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, room):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", room)
    counts = vocabulary()
    if room < 100:
        counts = dict(list(counts.items())[:150] + list(counts.items())[-9:])
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.variants(rows).collect()
    assert len(found) == len(counts)
    assert {tuple(r) for r in found} == expected(counts)


def test_words_of_texts(spark):
    texts = ["Wonderful WONDERFUL wonderful-wonderfül short", None, "", "wonderfül 12wonderfulx", "wonderfulx É"]
    rows = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n long")
    assert {tuple(r) for r in spelling.word_counts(rows).collect()} == {
        ("wonderful", 3), ("wonderfül", 2), ("wonderfulx", 2)}
    assert {(r.word, r.n_near) for r in spelling.spelling_variants(rows).collect()} == {
        ("wonderful", 2), ("wonderfül", 1), ("wonderfulx", 1)}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
    assert spelling.spelling_variants(rows.where("text = ''")).count() == 0
