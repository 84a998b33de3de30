"""Customer matching against a comparison of all pairs. All customers here are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from brickyard.plans.matching import match_customers


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_equals_all_pairs(spark):
    rng = random.Random(7)
    days = [dt.date(1980, 1, 1), dt.date(1990, 2, 2), None]
    people = [(f"A{i}", f"cm{i % 110}", rng.choice(["Ann", "ana", "Anna", "Bob", "Rob", "Éva", None, ""]),
               "".join(rng.choices("xyz", k=rng.randint(2, 4)))) for i in range(120)]
    people += [("A3", "CM90", "Ann", "xyz"), people[5]]
    born = [(f"CM{i}", rng.choice(days)) for i in range(100)] + [("CM1", days[1]), ("CM1", days[1]), (None, days[0])]
    found = match_customers(spark.createDataFrame(people, "customer string, cst_key string, first_name string, last_name string"),
                            spark.createDataFrame(born, "cid string, bdate date"))
    rows = [(c, day, f"{first} {last}".lower()) for c, key, first, last in people if first
            for number, day in born if day and number == key.upper()]
    person = {c: c for c, _, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, day, name in rows:
            for b, other, second in rows:
                if day == other and person[b] < person[a] and one_edit(name, second):
                    person[a], changed = person[b], True
    members = {p: sum(q == p for q in person.values()) for p in person.values()}
    expected = {(c, p, members[p]) for c, p in person.items() if members[p] > 1}
    result = found.collect()
    assert len(result) == len(expected) > 20 and {tuple(r) for r in result} == expected


def test_empty_table(spark):
    people = spark.createDataFrame([], "customer string, cst_key string, first_name string, last_name string")
    assert match_customers(people, spark.createDataFrame([], "cid string, bdate date")).count() == 0
