"""Each corpus operator on nulls, repeated rows, a very long text and columns named like its own.

All texts here are made up for the tests.
"""

from __future__ import annotations

import pytest
from brickyard.llm import contamination, embeddings, licenses, near_duplicates, passages, pieces, shards

LONG = " ".join(f"w{i}" for i in range(30_000))
OTHERS = ["id", "n", "doc", "key", "at", "content", "digest", "grams", "word", "size", "ids", "component", "_m"]


def table(spark, rows):
    """Rows (doc_id, text) with a text column for each name that operators use inside."""
    return spark.createDataFrame([(*row, *OTHERS) for row in rows],
                                 "doc_id long, text string, " + ", ".join(f"{c} string" for c in OTHERS))


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [(1, LONG), (2, LONG), (2, LONG), (3, None), (4, ""), (None, "a lone text")])


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_near_duplicates(docs):
    """A document without an id is in no group."""
    found = rows_of(near_duplicates.near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept")
    assert found == sorted([(1, 29_996, 1, True), (2, 29_996, 1, False), (2, 29_996, 1, False), (3, 0, 3, True),
                            (4, 0, 4, True), (None, 1, None, None)], key=repr)


def test_repeats_are_cut_from_their_own_text_only(spark):
    """Rows that repeat a document id may have different texts."""
    passage, clean = (" ".join(f"{c}{i}" for i in range(40)) for c in "pc")
    docs = table(spark, [(1, passage), (2, passage), (2, clean), (3, None), (None, "a lone text"), (5, LONG), (6, LONG)])
    found = passages.without_repeats(spark, docs, "")
    assert found.columns == docs.columns
    assert rows_of(found, "doc_id", "text") == sorted(
        [(1, passage), (2, ""), (2, clean), (3, None), (None, "a lone text"), (5, LONG), (6, "")], key=repr)


def test_benchmark_passages(spark, docs, scratch):
    folder = f"{scratch}/odd-benchmark"
    items = [("q", " ".join(LONG.split()[20_000:20_012])), ("q", None), (None, "a lone text"), ("r", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    rest = contamination.without_benchmark(spark, docs, folder)
    assert rest.columns == docs.columns
    assert rows_of(rest, "doc_id") == sorted([(3,), (4,), (None,)], key=repr)
    found = rows_of(contamination.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items")
    assert found == sorted([(1, 30_000, 12, 1), (2, 30_000, 12, 1), (2, 30_000, 12, 1), (3, 0, 0, 0), (4, 0, 0, 0),
                            (None, 3, 3, 0)], key=repr)


def test_shards(docs):
    found = shards.balanced_shards(docs, 3)
    assert sorted(r["count"] for r in found.groupBy("shard").count().collect()) == [2, 2, 2]
    assert rows_of(found, "doc_id") == rows_of(docs, "doc_id")


def test_encoding(docs):
    found = pieces.encode_decode(docs, pieces.default_model())
    assert set(docs.columns) <= set(found.columns)
    assert rows_of(found, "doc_id", "decoded") == sorted(
        [(r.doc_id, r.text or "") for r in docs.collect()], key=repr)


def test_licences(docs):
    found = rows_of(licenses.scan(docs), "doc_id", "n_words", "n_base", "labels")
    assert found == sorted([(1, 30_000, 0, ""), (2, 30_000, 0, ""), (2, 30_000, 0, ""), (3, 0, 0, ""), (4, 0, 0, ""),
                            (None, 3, 0, "")], key=repr)


def test_vectors(spark):
    """Repeated rows of an id are vectors of their own, linked with each other."""
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.0, 1.0], 1), (None, [5.0, 5.0], 1), (3, None, None)]
    table = spark.createDataFrame([(*r, "a", "b") for r in rows],
                                  "vec_id long, embedding array<double>, label int, id string, content string")
    found = rows_of(embeddings.near_vectors(table), "vec_id", "n_links", "component_id")
    assert found == sorted([(1, 1, 1), (1, 1, 1), (2, 0, 2), (3, 0, 3), (None, 0, None)], key=repr)
    assert embeddings.near_vectors(table.limit(0)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for found in (near_duplicates.near_duplicates(none), passages.repeated_passages(none), shards.balanced_shards(none),
                  pieces.encode_decode(none, pieces.default_model()), licenses.scan(none)):
        assert found.count() == 0
