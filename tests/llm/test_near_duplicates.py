"""Near duplicates in large groups of near copies. The texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from brickyard.llm import near_duplicates


def copies(seed: int, n: int, least: int, most: int, first: int = 0) -> list[tuple[int, str]]:
    """Texts of 100 words that differ from one text in ``least`` to ``most`` words."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in range(100)]
        for at in rng.sample(range(0, 100, 3), rng.randint(least, most)):
            words[at] = f"x{rng.randrange(2)}-{at}"
        rows.append((first + i, " ".join(words)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_comparing_by_differences_alone_finds_every_group(spark, monkeypatch, seed):
    monkeypatch.setattr(near_duplicates, "SMALL", 0)
    monkeypatch.setattr(near_duplicates, "ROUNDS", 0)
    docs = copies(seed, 90, 3, 9)
    grams = {i: set(zip(w, w[1:])) for i, text in docs for w in [text.split()]}
    low = {i: i for i in grams}
    changed = True
    while changed:
        changed = False
        for a in grams:
            for b in grams:
                if low[b] < low[a] and 100 * len(grams[a] & grams[b]) >= 80 * len(grams[a] | grams[b]):
                    low[a], changed = low[b], True
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), width=2).collect()
    assert 10 < len(set(low.values())) < 85 and {r.doc_id: r.component_id for r in found} == low


def test_near_misses_of_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    compared = []

    def counting(pairs, *args, confirmed=near_duplicates.confirmed):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", counting)
    docs = copies(3, 400, 1, 2) + copies(4, 60, 8, 9, first=400)
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), width=2).collect()
    assert {r.component_id for r in found[:400] if r.doc_id < 400} == {0}
    assert compared[-1] < 10 * len(docs)


def test_texts_are_not_shuffled_to_find_those_of_few_ids(spark, monkeypatch, tmp_path):
    plans = []

    def noting(df, folder, stored=near_duplicates.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, folder)

    monkeypatch.setattr(near_duplicates, "stored", noting)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame(copies(5, 20, 1, 2), "id long, text string")
        ids = spark.createDataFrame([(3,), (3,), (7,)], "id long")
        found = []
        for few in (near_duplicates.FEW_IDS, 0):
            monkeypatch.setattr(near_duplicates, "FEW_IDS", few)
            sets = near_duplicates.shingle_sets(docs, ids, 2, near_duplicates.spaced_words, str(tmp_path))
            found.append(sorted((r.id, r.grams) for r in sets.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [i for i, _ in found[0]] == [3, 7] and found[0] == found[1]
    assert "SortMergeJoin" not in plans[1] and "SortMergeJoin" in plans[3]
