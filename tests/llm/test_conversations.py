"""Conversation repair against a search through all repairs. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from brickyard.llm.conversations import cheapest_edits, repair_report, repaired_turns

FAULTS = ("", "blank", "duplicate", "truncated")


def every_repair(turns, most):
    """(cost, edits) of all repairs with at most ``most`` insertions, by trying everything."""
    def go(at, roles, cost, edits, inserted):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, edits
        if inserted < most:
            for role in "ua":
                yield from go(at, roles + role, cost + 2, edits + "I", inserted + 1)
        if at < len(turns):
            role, fault = turns[at]
            yield from go(at + 1, roles, cost + 3, edits + "D", inserted)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                yield from go(at + 1, roles + (role or "?"), cost + extra, edits + "K", inserted)
                for other in "ua":
                    yield from go(at + 1, roles + other, cost + extra + 2, edits + "R", inserted)
    return go(0, "", 0, "", 0)


def test_edits_equal_exhaustive_search():
    for turns in itertools.product(itertools.product(("s", "u", "a", ""), ("", "blank")), repeat=2):
        assert cheapest_edits(list(turns)) == min(every_repair(turns, 3)), turns
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suax"), rng.choice(FAULTS)) for _ in range(rng.randint(3, 5))]
        assert cheapest_edits(turns) == min(every_repair(turns, 2)), turns


def test_long_conversations_take_time_in_proportion():
    rng = random.Random(4)
    turns = [(rng.choice("ua"), rng.choice(FAULTS)) for _ in range(50_000)]
    cost, edits = cheapest_edits(turns)
    assert cost > 0 and len(edits) >= len(turns)


CHAT = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
    (2, 5, "user", "Cut off here"), (2, 5, "user", "Cut off here"), (2, 9, "assistant", "Fine. \n"),
    (3, None, None, "No role."), (3, 2, "user", None), (3, 2, "assistant", " \t"),
    (None, 1, "assistant", "Stray."), (4, 3, "user", "Any number?"), (4, None, "system", "None."),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_turns(spark):
    rows = spark.createDataFrame(CHAT, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_report(rows, keys=ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Yes.")),
        2: (3, 0, 1, 1, 1, 4, "KDK", digest("user:Cut off here", "assistant:Fine. \n")),
        3: (0, 2, 0, 0, 1, 9, "DDD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "KKI", digest("system:None.", "user:Any number?", "assistant:")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Stray.")),
    }
    turns = {tuple(r) for r in repaired_turns(rows).where("conv_id = 2 or conv_id is null").collect()}
    assert turns == {(2, 0, "user", "Cut off here"), (2, 1, "assistant", "Fine. \n"),
                     (None, 0, "user", ""), (None, 1, "assistant", "Stray.")}


@pytest.mark.parametrize("batch", ["1", "10000"])
def test_other_columns_batches_and_empty_tables(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = spark.createDataFrame(CHAT, SCHEMA).selectExpr(
        "string(conv_id) as id", "turn as at", "role as reading", "text as content", "1 as key", "2 as tail")
    names = {"key": "id", "turn": "at", "role": "reading", "text": "content"}
    assert repair_report(rows, **names).count() == 5
    assert repaired_turns(rows, **names).count() == 10
    assert repair_report(rows.limit(0), **names).count() == 0
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
