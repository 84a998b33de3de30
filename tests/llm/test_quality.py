"""Quality verdicts against plain counting. All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from brickyard.llm import quality

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng: random.Random, n: int) -> str:
    common, rare = "the of and to in is that it for was".split(), [f"word{chr(97 + i)}" * 2 for i in range(26)]
    return " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    rows = [(i, "en", prose(rng, rng.randint(120, 400))) for i in range(60)]
    menu = " | ".join("".join(rng.choices("bcdfghiklmn", k=8)) for _ in range(200))
    noise = " ".join("".join(rng.choices("AB%$&#*!", k=7)) for _ in range(200))
    odd = ["", None, " \n\t", "a b c d e", "a b c d e f a b c d e f a", "x x x x x x x", "a\x0bb\x0cc\x1cd e",
           "same line\nsame line\n\n\nsame line \nother", "日本 🤦 é", "a b c d e " * 300, "**\n**\n#"]
    odd += [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(40)]
    return (rows + [(100, "en", menu), (101, "en", noise), (102, None, noise), (103, None, prose(rng, 300))]
            + [(200 + i, None if i % 2 else "xx", t) for i, t in enumerate(odd)])


def test_counts_and_verdicts(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in quality.judge(rows).collect()}
    assert len(found) == len(texts)
    for key, _, text in texts:
        row, counts = found[key], counted(text)
        assert tuple(row[c] for c in COUNTS) == counts, text
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    assert [found[i].base_failed for i in (100, 101, 102, 103)] == [False] * 4
    assert [found[i].kept for i in (100, 101, 102, 103)] == [False, False, False, True]
    assert all(found[i].kept for i in range(60))


def test_distance_is_jensen_shannon(spark):
    one, other = [0.5, 0.25, 0.0], [0.25, 0.0, 0.5]
    full = [(p, q) for p, q in zip([*one, 0.25], [*other, 0.25], strict=True)]
    expected = math.sqrt(sum(x * math.log2(2 * x / (p + q)) for p, q in full for x in (p, q) if x) / 2)
    row = spark.createDataFrame([(one, other)], "a array<double>, b array<double>")
    assert row.select(quality.distance(row.a, row.b)).first()[0] == pytest.approx(expected)
    assert row.select(quality.distance(row.a, row.a)).first()[0] == 0


def test_repeated_rows_other_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, "t", "w")] * 2, "body string, chars int, known string, w string")
    found = quality.judge(rows, key="chars", text="body", lang="w").collect()
    assert [(r.chars, r.n_words, r.kept) for r in found] == [(1, 0, False)] * 2
    assert quality.judge(rows.limit(0), key="chars", text="body", lang="w").count() == 0


def test_plan_runs_no_python(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    for df in (quality.judge(rows), quality.references(rows.select("lang", "text"))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InPandas" not in plan
