"""Repeated passages against a comparison of all pairs. The texts are made up for the test."""

from __future__ import annotations

import random

from brickyard.llm import passages

WORDS = [f"w{i}" for i in range(300)]


def corpus(seed: int) -> list[tuple[int, str]]:
    """Documents of random lines, many of them copied from a few with some words changed."""
    rng = random.Random(seed)
    sources = [rng.choices(WORDS, k=rng.randint(20, 90)) for _ in range(12)]
    docs = []
    for i in range(80):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = list(rng.choice(sources)) if rng.random() < 0.6 else rng.choices(WORDS, k=rng.randint(5, 60))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            lines.append(" ".join(words))
        docs.append((i, rng.choice(["\n", " "]).join(lines)))
    return docs


def test_paragraph_groups_equal_all_pairs(spark):
    docs = corpus(1)
    lines = {(i, at): line.split() for i, text in docs for at, line in enumerate(text.split("\n"))}
    grams = {place: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for place, w in lines.items()
             if len(w) >= passages.MIN_WORDS}
    group = {place: place for place in grams}
    changed = True
    while changed:
        changed = False
        for a in grams:
            for b in grams:
                if group[b] < group[a] and 100 * len(grams[a] & grams[b]) >= 80 * len(grams[a] | grams[b]):
                    group[a], changed = group[b], True
    sizes = {low: sum(g == low for g in group.values()) for low in group.values()}
    want = {(*place, place == low) for place, low in group.items() if sizes[low] > 1}
    found = passages.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(want) > 20 and {(r.doc_id, r.line, r.kept) for r in found} == want and len(found) == len(want)
    assert len({r.passage_id for r in found}) == sum(n > 1 for n in sizes.values())


def test_shared_runs_cover_every_shared_window(spark):
    docs, size = corpus(2), passages.RUN
    held: dict[tuple, set[int]] = {}
    for i, text in docs:
        words = text.split()
        for at in range(len(words) - size + 1):
            held.setdefault(tuple(words[at:at + size]), set()).add(i)
    want = {(i, at + n, i == min(held[window])) for i, text in docs for words in [text.split()]
            for at in range(len(words) - size + 1) for window in [tuple(words[at:at + size])]
            if len(held[window]) > 1 for n in range(size)}
    found = passages.shared_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(want) > 500 and {(r.doc, r.at + n, r.kept) for r in found for n in range(r.n_words)} == want


def test_groups_leave_only_their_result_stored(spark, tmp_path, monkeypatch):
    from brickyard.llm.near_duplicates import near_duplicates
    from brickyard.operators import components

    monkeypatch.setattr(components, "ensure_checkpoint_dir", lambda spark, root: str(tmp_path))
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "h i j k l m n")], "doc_id long, text string")
    found = near_duplicates(docs)
    assert len(list(tmp_path.iterdir())) == 1
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
