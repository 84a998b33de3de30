"""Amounts that are too large, and totals of zero, do not stop a load or a report."""

from __future__ import annotations

from decimal import Decimal

from brickyard.functions.amounts import repair_amount
from brickyard.plans.reports import category_share


def test_amount_too_large_for_its_column_becomes_null(spark):
    lines = spark.createDataFrame([(None, 10 ** 12, Decimal("99999999.99")), (None, 2, Decimal("1.50"))],
                                  "amount bigint, quantity bigint, price decimal(10,2)")
    found = lines.select("quantity", repair_amount("amount", "quantity", "price").alias("a")).collect()
    assert {r.quantity: r.a for r in found} == {10 ** 12: None, 2: 3}


def test_category_share_of_no_revenue_is_null(spark):
    fact = spark.createDataFrame([(1, 5, 1), (1, -5, 1)], "product_key bigint, sales_amount bigint, quantity bigint")
    products = spark.createDataFrame([(1, "Bikes")], "product_key bigint, category string")
    assert [tuple(r) for r in category_share(fact, products).collect()] == [("Bikes", 0, None)]
