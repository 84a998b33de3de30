"""As-of join against a search through all versions, and a hot key over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from brickyard.operators.asof import asof_join
from brickyard.plans import costing

DAY = dt.date(2024, 1, 1)


def rows(seed: int, n: int):
    """Events and versions with ties, NULLs, repeated rows and keys on one side only; one key holds most events."""
    rng = random.Random(seed)

    def when():
        return rng.choice([None, *(DAY + dt.timedelta(days=d) for d in range(30))])

    events = [(i, rng.choice(["hot"] * 8 + ["a", "b", None, "unknown"]), when()) for i in range(n)]
    versions = [(rng.choice(["hot", "a", "b", None, "unsold"]), when(), rng.choice([None, 1, 2, 3]),
                 rng.choice([None, 5, 7])) for _ in range(25)]
    return events + events[:3], versions + versions[:5]


def latest(versions, key, time):
    def low(v):
        return (v is not None, v or 0)

    fitting = [v for v in versions if None not in (key, time, v[1]) and v[0] == key and v[1] <= time]
    return max(fitting, key=lambda v: (v[1], low(v[2]), low(v[3])), default=(None, None, None, None))


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_equals_search_through_all_versions(spark, parts):
    events, versions = rows(parts, 400)
    left = spark.createDataFrame(events, "id int, product string, day date")
    right = spark.createDataFrame(versions, "product string, start date, id int, cost int")
    found = asof_join(left, right, ("product", "day"), ("product", "start"),
                      {"version": "id", "since": "start", "cost": "cost"}, rank=("id", "cost"), num_partitions=parts)
    expected = []
    for event in events:
        _, since, version, cost = latest(versions, event[1], event[2])
        expected.append((*event, version, since, cost))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    if parts == 40:  # the hot key's events are read by many tasks
        held = found.where("product = 'hot'").selectExpr("spark_partition_id() as p").distinct().count()
        assert held > 10


def test_a_later_version_leaves_earlier_margins_alone(spark):
    sales = spark.createDataFrame(
        [("o1", "p", dt.date(2024, 1, 5), 2, 100), ("o2", "p", dt.date(2024, 3, 5), 2, 100), ("o3", "p", None, 1, 9)],
        "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_quantity long, sls_sales long")
    schema = "prd_id long, prd_key string, prd_start_dt date, prd_cost long"
    old = [(1, "p", dt.date(2024, 1, 5), 10)]
    new = [*old, (2, "p", dt.date(2024, 2, 1), 30)]
    margins = [{r.sls_ord_num: r.margin for r in costing.sales_at_product_version(
        sales, spark.createDataFrame(v, schema)).collect()} for v in (old, new)]
    assert margins == [{"o1": 80, "o2": 80, "o3": None}, {"o1": 80, "o2": 40, "o3": None}]


def test_empty_sides(spark):
    events = spark.createDataFrame([(1, "p", DAY)], "id int, product string, day date")
    none = spark.createDataFrame([], "product string, start date")
    on = (("product", "day"), ("product", "start"), {"since": "start"})
    assert [tuple(r) for r in asof_join(events, none, *on).collect()] == [(1, "p", DAY, None)]
    assert asof_join(events.limit(0), none, *on).count() == 0
