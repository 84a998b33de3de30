"""Physical plans: no Python per row, and no step that gathers a whole table in
one partition."""

from __future__ import annotations

import datetime as dt

import pytest

from brickyard.plans import checks, gold, refresh, reports, silver
from brickyard.schemas import FEED_ORDER
from brickyard.sources.feeds import read_raw
from conftest import AS_OF, data_dir

PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark):
    return refresh.current_run(spark, data_dir("sf0.001"))


def table_sized_steps(spark, run):
    root = data_dir("sf0.001")
    load = dt.datetime(2025, 1, 2)
    steps = {f"clean {n}": silver.build_silver(n, read_raw(spark, root, n), AS_OF, load)
             for n in FEED_ORDER}
    s = run.silver
    steps["dim_customers"] = gold.dim_customers(s("crm_cust_info"), s("erp_cust_az12"),
                                                s("erp_loc_a101"))
    steps["dim_products"] = gold.dim_products(s("crm_prd_info"), s("erp_px_cat_g1v2"))
    steps["fact_sales"] = gold.fact_sales(s("crm_sales_details"), run.gold("dim_products"),
                                          run.gold("dim_customers"))
    steps["sales_star"] = gold.sales_star(run.gold("fact_sales"), run.gold("dim_customers"),
                                          run.gold("dim_products"))
    steps["version sequence"] = checks.dq_version_sequence(read_raw(spark, root, "crm_prd_info"))
    return steps


def single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange of a plan."""
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines)
            if "Exchange SinglePartition" in line]


def test_table_sized_steps_never_use_one_partition(spark, run):
    """Only tables with one row per range partition may be gathered into one task."""
    for name, df in table_sized_steps(spark, run).items():
        plan = plan_of(df)
        for feeding in single_partition_inputs(plan):
            assert "Aggregate(key" in feeding and "=[_part#" in feeding, (name, feeding)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_reports_and_checks_run_no_python(spark, run):
    f, c, p = run.gold("fact_sales"), run.gold("dim_customers"), run.gold("dim_products")
    raw_sales = read_raw(spark, data_dir("sf0.001"), "crm_sales_details")
    frames = [
        reports.sales_by_country(f, c), reports.customer_report(f, c, AS_OF),
        reports.product_report(f, p), reports.cumulative_sales(f),
        reports.product_yearly_performance(f, p), reports.order_fulfilment(f),
        checks.dq_scorecard(raw_sales, run.silver("crm_sales_details"),
                            read_raw(spark, data_dir("sf0.001"), "crm_prd_info"), AS_OF),
        checks.dq_referential_integrity(f, p, c),
    ]
    for df in frames:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_latest_record_is_limited_before_the_shuffle(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "crm_cust_info")
    plan = plan_of(silver.silver_customers(raw, dt.datetime(2025, 1, 2)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "crm_prd_info")
    plan = checks.dq_validity_range(raw)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_start_dt:date,prd_end_dt:date>" in plan


def test_star_read_scans_only_the_columns_it_returns(spark, run):
    plan = plan_of(gold.sales_star(run.gold("fact_sales"), run.gold("dim_customers"),
                                   run.gold("dim_products")))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    assert len(schemas) == 3
    unused = ("birthdate", "marital_status", "product_cost", "shipping_date", "due_date")
    assert not any(f"{name}:" in s for s in schemas for name in unused)


def test_product_report_counts_orders_and_customers_without_copying_lines(spark):
    from brickyard.plans.reports import product_report

    fact = spark.createDataFrame(
        [(1, "A", 7, 10, 1), (1, "A", 8, 5, 1), (1, None, 7, 1, 1), (1, "B", None, None, 2), (None, "C", 9, 3, 1)],
        "product_key long, order_number string, customer_key long, sales_amount long, quantity long"
    ).selectExpr("*", "date'2024-01-02' as order_date")
    dim = spark.createDataFrame([(1, "p", "n", "c", 2), (2, "q", "m", "c", 3)],
                                "product_key long, product_number string, product_name string, category string, product_cost long")
    report = product_report(fact, dim)
    assert "Expand" not in report._jdf.queryExecution().sparkPlan().toString()
    found = {r.product_key: (r.total_orders, r.total_customers, r.total_sales, r.total_quantity) for r in report.collect()}
    assert found == {1: (2, 2, 16, 5), 2: (0, 0, 0, 0)}
