"""Customer deliveries merged into the stored table. All customers here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from brickyard.plans import deliveries
from brickyard.schemas import RAW_SCHEMAS
from brickyard.sources.store import TableStore


def delivery(spark, *rows):
    return spark.createDataFrame([(i, f"CM{i}", name, "Doe", "M", "F", dt.date(2024, 1, day))
                                  for i, name, day in rows], RAW_SCHEMAS["crm_cust_info"])


def stored(store):
    return {r.customer_id: (r.customer_key, r.first_name)
            for r in store.read(deliveries.LAYER, deliveries.TABLE).collect()}


def test_keys_stay_and_repeats_change_nothing(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    deliveries.load_customer_delivery(store, delivery(spark, (30, "Cy", 1), (10, "Ann", 1), (0, "None", 1)))
    assert stored(store) == {10: (1, "Ann"), 30: (2, "Cy")}
    second = delivery(spark, (20, " Bo ", 2), (10, "Anna", 2), (10, "Ann", 1), (5, "Di", 2))
    expected = {10: (1, "Anna"), 30: (2, "Cy"), 5: (3, "Di"), 20: (4, "Bo")}
    for _ in range(2):
        deliveries.load_customer_delivery(store, second)
        assert stored(store) == expected
    deliveries.load_customer_delivery(store, second.limit(0))
    assert stored(store) == expected


def test_a_failed_merge_leaves_the_table_whole(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    deliveries.load_customer_delivery(store, delivery(spark, (1, "Ann", 1)))
    broken = delivery(spark, (2, "Bo", 1)).selectExpr(
        "cst_id", "raise_error('stopped') as cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
        "cst_gndr", "cst_create_date")
    try:
        deliveries.load_customer_delivery(store, broken)
        raise AssertionError("the merge should have failed")
    except Exception as error:
        assert "stopped" in str(error)
    assert stored(store) == {1: (1, "Ann")}


def sales(spark, *rows):
    """Sales lines (order, product, quantity)."""
    return spark.createDataFrame([(order, product, 1, "20240105", None, None, 10, n, None) for order, product, n in rows],
                                 RAW_SCHEMAS["crm_sales_details"])


def held(store):
    return sorted((r.sls_ord_num, r.sls_prd_key, r.sls_quantity, r.delivery)
                  for r in deliveries.stored_sales(store).collect())


def test_an_order_sent_again_replaces_its_lines(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    deliveries.load_sales_delivery(store, sales(spark, ("a", "p", 1), ("a", "q", 1), ("b", "p", 1), ("b", "p", 1),
                                                (None, "p", 1)), 1)
    second = sales(spark, ("a", "p", 5), ("c", "p", 2), (None, "q", 1))
    expected = [("a", "p", 5, 2), ("b", "p", 1, 1), ("b", "p", 1, 1), ("c", "p", 2, 2)]
    for _ in range(2):
        deliveries.load_sales_delivery(store, second, 2)
        assert held(store) == expected
    assert store.read(deliveries.LAYER, deliveries.UNNUMBERED).count() == 1
    deliveries.compact_sales(store)
    assert held(store) == expected
    deliveries.load_sales_delivery(store, sales(spark, ("b", "z", 9)), 3)
    assert held(store) == [("a", "p", 5, 2), ("b", "z", 9, 3), ("c", "p", 2, 2)]


def test_a_delivery_writes_only_its_own_lines(spark, scratch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="merge-", dir=scratch))
    deliveries.load_sales_delivery(store, sales(spark, *((f"o{i}", "p", 1) for i in range(50))), 1)
    version = deliveries.load_sales_delivery(store, sales(spark, ("o7", "q", 2)), 2)
    assert store.read(deliveries.LAYER, deliveries.SALES, version).count() == 1
    assert len(held(store)) == 50
