"""Cleaning, gold and check rules on small built rows with worked-out results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from brickyard.functions.dates import parse_date_text
from brickyard.operators.joins import anti_join, not_in
from brickyard.plans import checks, gold, silver
from brickyard.schemas import RAW_SCHEMAS
from conftest import AS_OF

d = dt.date
LOAD = dt.datetime(2025, 1, 2, 3, 4, 5)


def raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_customers_keep_newest_whole_record(spark):
    rows = [
        (1, "AW01", "Ana", "Roe", "S", "F", d(2020, 1, 1)),
        (1, "AW01", " Ana ", None, " m", "f ", d(2021, 1, 1)),
        (1, "AW01", "Ana", "Roe", "S", "F", None),
        (2, "AW02", "Bo", "Lin ", "X", "Male", None),
        (3, "AW03", "Cy", "Oak", "s", None, d(2020, 5, 5)),
        (0, "BAD1", None, None, None, None, None),
        (None, "BAD2", None, None, None, None, None),
    ]
    out = silver.silver_customers(raw(spark, "crm_cust_info", rows), LOAD).drop("dwh_create_date")
    assert sorted(out.collect()) == [
        (1, "AW01", "Ana", None, "Married", "Female", d(2021, 1, 1)),
        (2, "AW02", "Bo", "Lin", "n/a", "n/a", None),
        (3, "AW03", "Cy", "Oak", "Single", "n/a", d(2020, 5, 5)),
    ]


PRODUCTS = [
    (1, "AA-BB-P-1", "one", None, "m ", d(2019, 1, 1), d(2030, 1, 1)),
    (2, "AA-BB-P-1", "one", 12, "R", d(2020, 3, 1), None),
    (3, "AA-BB-P-2", "two", -5, "S", d(2020, 1, 1), None),
    (4, "AA-BB-P-2", "two", 7, "T", d(2020, 1, 1), d(2019, 1, 1)),
    (5, "CC-DD-P-2", "two", 8, None, d(2021, 1, 1), None),
    (6, "A-B", "six", 1, "Z", None, None),
]


def test_products_split_keys_and_rebuild_validity(spark):
    out = silver.silver_products(raw(spark, "crm_prd_info", PRODUCTS), LOAD)
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt)
           for r in out.collect()}
    assert got == {
        1: ("AA_BB", "P-1", 0, "Mountain", d(2020, 2, 29)),
        2: ("AA_BB", "P-1", 12, "Road", None),
        3: ("AA_BB", "P-2", -5, "Other Sales", d(2019, 12, 31)),
        4: ("AA_BB", "P-2", 7, "Touring", None),
        5: ("CC_DD", "P-2", 8, "n/a", None),
        6: ("A_B", "", 1, "n/a", None),
    }


def test_product_dimension_keys_current_versions(spark):
    prod = silver.silver_products(raw(spark, "crm_prd_info", PRODUCTS), LOAD)
    cat = silver.silver_categories(raw(spark, "erp_px_cat_g1v2", [("AA_BB", "A", "B", "Yes")]), LOAD)
    dim = gold.dim_products(prod, cat)
    assert sorted((r.product_id, r.product_key) for r in dim.collect()) == [
        (2, 3), (4, 2), (5, 4), (6, 1)]


SALES = [  # amount, quantity, price -> loaded amount, loaded price, strict (amount, price) or None
    (20, 2, D("10.00"), 20, D("10.00"), None),
    (25, 2, D("10.00"), 25, D("10.00"), (D("20"), D("10"))),
    (None, 2, D("10.00"), 20, D("10.00"), (D("20"), D("10"))),
    (0, 1, D("2.50"), 3, D("2.50"), (D("2.5"), D("2.5"))),
    (-20, 2, D("-10.00"), 20, D("10.00"), (D("20"), D("-10"))),
    (20, 2, D("-10.00"), 20, D("10.00"), None),
    (10, 3, None, 10, D("3.33"), None),
    (201, 200, None, 201, D("1.01"), None),
    (20, 2, D("0.00"), 20, D("10.00"), (D("0"), D("10"))),
    (20, 0, None, 20, D("0.00"), None),
    (-20, 2, None, -20, D("-10.00"), (None, D("-10"))),
    (0, 0, D("0.00"), None, D("0.00"), (D("0"), None)),
    (None, 2, None, None, None, (None, None)),
    (None, -2, D("10.00"), -20, D("10.00"), (D("-20"), D("10"))),
    (20, None, None, 20, None, None),
]


def _sales_df(spark):
    rows = [(f"SO{i}", "P-1", 1, "20110105", "2011-01-05", "0", a, q, p)
            for i, (a, q, p, *_rest) in enumerate(SALES)]
    return raw(spark, "crm_sales_details", rows)


def _n(v):
    return None if v is None else v.normalize()


def test_sales_repair_rules(spark):
    out = {r.sls_ord_num: r for r in silver.silver_sales(_sales_df(spark), LOAD).collect()}
    for i, (_a, _q, _p, amount, price, _strict) in enumerate(SALES):
        r = out[f"SO{i}"]
        assert (r.sls_sales, _n(r.sls_price)) == (amount, _n(price)), SALES[i]
        assert (r.sls_order_dt, r.sls_ship_dt, r.sls_due_dt) == (d(2011, 1, 5), d(2011, 1, 5), None)


def test_strict_reconciliation_lists_only_inconsistent_lines(spark):
    out = {r.sls_ord_num: r for r in checks.reconcile_strict(_sales_df(spark)).collect()}
    for i, (*_cols, strict) in enumerate(SALES):
        if strict is None:
            assert f"SO{i}" not in out, SALES[i]
        else:
            r = out[f"SO{i}"]
            assert (_n(r.new_sales), _n(r.new_price)) == (_n(strict[0]), _n(strict[1])), SALES[i]


def test_eight_characters_are_a_date_only_if_all_are_digits(spark):
    texts = ["20240131", "2024011T", "2024011 ", "2024011\t", " 2024011", "+2024011", "2024-101", "1012.567", "20240230"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date_text("t").alias("d"))
    assert [r.t for r in rows.collect() if r.d is not None] == ["20240131"]


def test_date_texts(spark):
    texts = ["2011-01-05", "20110105", "", "0", "5489", "20110230", "0000-00-00", None, " 20110105",
             "  "]
    rows = [(f"SO{i}", "P", 1, t, t, t, 1, 1, D("1.00")) for i, t in enumerate(texts)]
    out = {r.sls_ord_num: r.sls_order_dt
           for r in silver.silver_sales(raw(spark, "crm_sales_details", rows), LOAD).collect()}
    assert [out[f"SO{i}"] for i in range(len(texts))] == [
        d(2011, 1, 5), d(2011, 1, 5), None, None, None, None, None, None, None, None]
    quarantined = {r.sls_ord_num: r.bad_columns
                   for r in checks.sales_quarantine(raw(spark, "crm_sales_details", rows)).collect()}
    assert quarantined == {f"SO{i}": "sls_order_dt,sls_ship_dt,sls_due_dt" for i in (3, 4, 5, 6, 8, 9)}


def test_erp_rules(spark):
    demo = raw(spark, "erp_cust_az12", [
        ("NASAW01", d(2025, 1, 2), "M\r"), ("nasAW02", d(2025, 1, 1), " female \r"),
        ("NASNAS1", d(1900, 1, 1), ""), ("XNAS1", None, None), ("AW05", d(1899, 5, 5), "X")])
    got = [tuple(r) for r in silver.silver_demographics(demo, AS_OF, LOAD).drop("dwh_create_date").collect()]
    assert sorted(got, key=repr) == sorted([
        ("AW01", None, "Male"), ("AW02", d(2025, 1, 1), "Female"), ("NAS1", d(1900, 1, 1), "n/a"),
        ("XNAS1", None, "n/a"), ("AW05", d(1899, 5, 5), "n/a")], key=repr)
    loc = raw(spark, "erp_loc_a101", [("AW-0-1", "US"), ("A", "USA\r"), ("B", "de"), ("C", " \r"),
                                      ("D", None), ("E", " france\r"), (None, "Canada\r\n")])
    got = sorted(tuple(r) for r in silver.silver_locations(loc, LOAD).drop("dwh_create_date")
                 .fillna("<null>", ["cid"]).collect())
    assert got == [("<null>", "Canada"), ("A", "United States"), ("AW01", "United States"),
                   ("B", "Germany"), ("C", "n/a"), ("D", "n/a"), ("E", "france")]
    assert checks.dq_leftover_codes(loc).count() == 0


def test_maintenance_flags(spark):
    cat = raw(spark, "erp_px_cat_g1v2", [("A", "c", "s", "Yes\r"), ("B", "c", "s", "No \r"),
                                         ("C", "c", "s", None), ("D", "c", "s", "yes"),
                                         ("E", "c", "s", "No ")])
    cleaned = {r.id: r.maintenance for r in silver.silver_categories(cat, LOAD).collect()}
    assert cleaned == {"A": "Yes", "B": "No ", "C": None, "D": "yes", "E": "No "}
    assert sorted(tuple(r) for r in checks.dq_accepted_values(cat).collect()) == [
        ("B", "No "), ("E", "No ")]
    untrimmed = checks.dq_untrimmed({
        "erp_px_cat_g1v2": cat,
        "crm_cust_info": raw(spark, "crm_cust_info", []),
        "crm_prd_info": raw(spark, "crm_prd_info", []),
    })
    # 'No \r' ends in a carriage return, so only the raw 'No ' has an outer space.
    assert [tuple(r) for r in untrimmed.collect()] == [("erp_px_cat_g1v2", "maintenance", "No ")]


def test_gold_gender_resolution_fanout_and_orphans(spark):
    cust = silver.silver_customers(raw(spark, "crm_cust_info", [
        (1, "AW01", "A", "A", "M", "F", d(2020, 1, 1)),
        (2, "AW02", "B", "B", "M", None, d(2020, 1, 1)),
        (3, "AW03", "C", "C", "M", None, d(2020, 1, 1)),
        (4, "AW04", "D", "D", "M", "M", d(2020, 1, 1)),
    ]), LOAD)
    demo = silver.silver_demographics(raw(spark, "erp_cust_az12", [
        ("AW01", d(1980, 1, 1), "Male"), ("aw02", d(1981, 1, 1), "M"), ("AW04", None, "M")]),
        AS_OF, LOAD)
    loc = silver.silver_locations(raw(spark, "erp_loc_a101", [
        ("AW-01", "DE"), ("AW-02", "US"), ("AW-04", "US"), ("AW-04", "DE")]), LOAD)
    dim = gold.dim_customers(cust, demo, loc)
    rows = sorted((r.customer_id, r.customer_key, r.gender, r.birthdate, r.country)
                  for r in dim.collect())
    assert rows == [(1, 1, "Female", d(1980, 1, 1), "Germany"),
                    (2, 2, "Male", d(1981, 1, 1), "United States"),
                    (3, 3, "n/a", None, None),
                    (4, 4, "Male", None, "Germany"),
                    (4, 5, "Male", None, "United States")]
    conflicts = sorted(tuple(r) for r in checks.dq_source_conflicts(cust, demo).collect())
    assert conflicts == [("Female", "Male", "Female"), ("n/a", "Male", "Male")]
    prod = silver.silver_products(raw(spark, "crm_prd_info", PRODUCTS), LOAD)
    cat = silver.silver_categories(raw(spark, "erp_px_cat_g1v2", [("AA_BB", "A", "B", "Yes")]), LOAD)
    fanout = checks.dq_join_fanout(cust, demo, loc, prod, cat)
    assert [tuple(r) for r in fanout.collect()] == [("customer", 4, 2)]
    sales = silver.silver_sales(raw(spark, "crm_sales_details", [
        ("S1", "P-1", 1, "20190505", None, None, 10, 1, D("10.00")),
        ("S2", "P-2", 2, "20190505", None, None, 10, 1, D("10.00")),
        ("S3", "P-9", 9, "20190505", None, None, 10, 1, D("10.00")),
    ]), LOAD)
    dim_p = gold.dim_products(prod, cat)
    fact = gold.fact_sales(sales, dim_p, dim)
    got = sorted((r.order_number, r.product_key, r.customer_key) for r in fact.collect())
    assert got == [("S1", 3, 1), ("S2", 2, 2), ("S2", 4, 2), ("S3", None, None)]
    missing = sorted(tuple(r) for r in checks.dq_referential_integrity(fact, dim_p, dim).collect())
    assert missing == [("S3", None, None, "customer"), ("S3", None, None, "product")]


def test_not_in_and_anti_join_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    right = spark.createDataFrame([(1,), (None,)], "k bigint")
    assert not_in(left, right, "k", "k").count() == 0
    assert sorted(anti_join(left, right.withColumnRenamed("k", "r"), "k", "r")
                  .fillna(-1).collect()) == [(-1,), (2,)]
    empty = spark.createDataFrame([], "k bigint")
    assert not_in(left, empty, "k", "k").count() == 3
    only_one = spark.createDataFrame([(1,)], "k bigint")
    assert [tuple(r) for r in not_in(left, only_one, "k", "k").collect()] == [(2,)]


def test_date_checks(spark):
    rows = [("A", "P", 1, "20240101", "20231231", "20240105", 1, 1, D("1")),
            ("B", "P", 1, "20240101", "20240110", "20240105", 1, 1, D("1")),
            ("C", "P", 1, "19990101", None, "0", 1, 1, D("1")),
            ("D", "P", 1, "29990101", "29990102", "29990103", 1, 1, D("1"))]
    sales = raw(spark, "crm_sales_details", rows)
    assert sorted(r.sls_ord_num for r in checks.dq_order_date_first(sales).collect()) == ["A"]
    assert sorted(r.sls_ord_num for r in checks.dq_date_chain(sales).collect()) == ["A", "B"]
    assert sorted(r.sls_ord_num for r in checks.dq_zero_dates(sales).collect()) == ["C"]
    assert sorted(r.sls_ord_num for r in checks.dq_date_bounds(sales, AS_OF).collect()) == ["C", "D"]
    card = {r.check_name: (r.checked_rows, r.failed_rows) for r in checks.dq_scorecard(
        sales, silver.silver_sales(sales, LOAD), raw(spark, "crm_prd_info", PRODUCTS), AS_OF).collect()}
    assert card["dq_date_chain"] == (4, 2)
    assert card["dq_validity_range"] == (6, 1)


def test_cleaning_checks_report_what_a_faulty_cleaning_leaves(spark, monkeypatch):
    """The rules are taken out, so that raw values reach the checks."""
    monkeypatch.setattr(silver, "clean_location_columns", lambda: ["cid", "cntry"])
    monkeypatch.setattr(silver, "clean_demographics_columns", lambda as_of: ["cid", "bdate", "gen"])
    loc = raw(spark, "erp_loc_a101", [("A", "US"), ("B", "de"), ("C", ""), ("D", None), ("E", "France")])
    assert sorted(r.cid for r in checks.dq_leftover_codes(loc).collect()) == ["A", "B", "C"]
    demo = raw(spark, "erp_cust_az12", [
        ("NASA", d(2025, 1, 2), "Male"), ("nasB", d(2025, 1, 1), "F"), ("XNAS", None, None), ("C", d(1980, 1, 1), "n/a")])
    assert [r.cid for r in checks.dq_future_dates(demo, AS_OF).collect()] == ["NASA"]
    assert sorted(r.cid for r in checks.dq_leftover_prefix(demo).collect()) == ["NASA", "nasB"]
    assert sorted(tuple(r) for r in checks.dq_gender_labels(demo).collect()) == [("XNAS", None), ("nasB", "F")]
