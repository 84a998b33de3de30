"""Behaviour reports on small worked-out rows, made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from brickyard.plans import behaviour
from brickyard.schemas import RAW_SCHEMAS, SIDE_SCHEMAS
from conftest import AS_OF


def sale(order, product, customer=1, day="20240105", amount=10, quantity=1):
    return (order, product, customer, day, None, None, amount, quantity, None)


def sales(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMAS["crm_sales_details"])


def test_country_periods_end_at_gaps_and_overlap(spark):
    one, two, three, four = (dt.date(2024, m, 1) for m in (1, 4, 7, 10))
    rows = [("CM-1", "US", one), ("CM1", " usa", two), ("CM-1", "USA", two),  # one spelling after another
            ("CM-1", "DE", two),  # two countries in one load
            ("CM-1", "US", four),  # back after a load without it
            ("CM-2", None, three), ("CM-2", "", four), (None, "US", four), ("CM-3", "US", None)]
    found = behaviour.customer_country_history(spark.createDataFrame(rows, SIDE_SCHEMAS["erp_loc_loads"]))
    assert {tuple(r) for r in found.collect()} == {
        ("CM1", "United States", one, two, 2, False), ("CM1", "Germany", two, two, 1, False),
        ("CM1", "United States", four, four, 1, True), ("CM2", "n/a", three, four, 2, True)}


def test_retention_counts_customers_once_and_leaves_out_odd_dates(spark):
    rows = [sale("a", "p", 1, "20240105"), sale("a", "p", 1, "20240105"), sale("b", "p", 1, "20240305"),
            sale("c", "p", 2, "2024-01-31"), sale("d", "p", 3, "20240201"), sale("e", "p", 2, "20250102"),
            sale("f", "p", 1, "19000101"), sale("g", "p", 0), sale("h", "p", None), sale("i", "p", 3, "0")]
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r) for r in behaviour.customer_retention(sales(spark, *rows), AS_OF).collect()} == {
        (january, 0, 2, 2, 100.0), (january, 2, 1, 2, 50.0), (february, 0, 1, 1, 100.0)}


@pytest.mark.parametrize("block", [256, 3])
def test_pairs_of_a_huge_order_meet_once(spark, block):
    products = [f"p{i:02}" for i in range(30)]
    rows = [sale("huge", p) for p in products] + [sale("small", "p00"), sale("small", "p01"), sale("small", "p01"),
                                                  sale("single", "é"), sale(None, "p00"), sale("huge", None)]
    found = behaviour.products_bought_together(sales(spark, *rows), block).collect()
    assert {(r.product_a, r.product_b) for r in found} == set(combinations(products, 2))
    assert len(found) == 30 * 29 // 2
    pair = next(r for r in found if (r.product_a, r.product_b) == ("p00", "p01"))
    assert tuple(pair)[2:] == (2, 2, 2, 1.5)


def test_notes_decide_what_negative_lines_are(spark):
    rows = [sale("a", "p", quantity=-2), sale("a", "p", quantity=-2), sale("b", "p", amount=-5, quantity=None),
            sale("c", "p", amount=-1), sale("d", "p", day="0", amount=-1), sale("e", "p"), sale(None, "p", amount=-7)]
    notes = [("a", "p", " r"), ("a", "p", "R"), ("a", "p", "X"), ("b", "p", "C"), ("b", "p", "E"), ("c", "p", "e"),
             ("e", "p", "R"), (None, "p", "R")]
    found = behaviour.returns_and_cancellations(sales(spark, *rows),
                                                spark.createDataFrame(notes, SIDE_SCHEMAS["crm_sales_notes"]))
    month = dt.date(2024, 1, 1)
    assert {tuple(r) for r in found.collect()} == {
        ("p", month, "return", 2, 4, 20), ("p", month, "unclear", 2, 1, 12), ("p", month, "error", 1, 1, 1),
        ("p", None, "unclear", 1, 1, 1)}


def test_orders_are_paired_without_joining_their_lines_to_each_other(spark):
    lines = spark.createDataFrame([("o1", "a"), ("o1", "b"), ("o1", "b"), ("o2", "b"), ("o2", "a"), ("o2", "c"), ("o3", "c")],
                                  "sls_ord_num string, sls_prd_key string")
    for block in (1, 2, 256):
        found = behaviour.products_bought_together(lines, block)
        assert "low" not in " ".join(x for x in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x)
        assert sorted(tuple(r)[:5] for r in found.collect()) == [("a", "b", 2, 2, 2), ("a", "c", 1, 2, 2), ("b", "c", 1, 2, 2)]
