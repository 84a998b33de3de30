"""The corpus pipeline's stages on small tables. All texts here are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from brickyard.llm import language

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def stored(spark, scratch, docs, benchmark):
    folder = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_all_stages_keep_clean_documents_and_their_columns(spark, scratch):
    """No document has a label, and two columns bear names that stages use."""
    clean = [(i, text(i, 120), None, i / 10, "a") for i in range(30)]
    shared = text(99, 60)
    rows = clean + [(40, text(1, 120) + " end", None, 0.5, "copy"), (41, text(41, 80) + " " + shared, None, 0.5, "b"),
                    (42, text(42, 80) + "\n" + shared, None, 0.5, "b"), (43, text(43, 50) + " " + text(77, 30), None, 1.0, "leak"),
                    (44, "12 34", None, 0.1, "no letters"), (45, None, None, 0.1, "null")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, ids string")
    folder = stored(spark, scratch, docs, [("q1", text(77, 30)), ("q2", "ban"), ("q3", None)])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {i for i, *_ in clean} | {41, 42}
    for i, words, lang, score, _ in clean:
        assert (found[i].text, found[i].lang, found[i].score) == (words, lang, score)
        assert found[i].decoded == words and found[i].n_tokens == len(found[i].ids)
    assert shared in found[41].text and shared not in found[42].text


def test_numerals_are_no_letters(spark):
    docs = spark.createDataFrame([(i, text(i, 30), "xx") for i in range(20)] + [(30, "½ ²", None), (31, "", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert found.pop(30) == found.pop(31) == "und" and set(found.values()) == {"xx"}


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert corpus_pipeline.run(spark, stored(spark, scratch, docs, [("q", "a b")])).count() == 0
