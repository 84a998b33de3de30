"""Jobs whose exact output is open: estimates, samples, timings and descriptions.
Each is checked against an exact count or the declared schemas instead."""

from __future__ import annotations

import pytest

from brickyard.plans import jobs
from brickyard.plans.checks import sql_failed_text
from brickyard.plans.silver import sql_date
from brickyard.schemas import LAYER_SCHEMAS
from conftest import data_dir, duck

FOLDERS = ("sf0.001", "odd")


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_profile_estimates(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    for r in jobs.approx_column_profile(spark, path).collect():
        rows, nulls, exact = con.execute(
            f'SELECT count(*), count(*) - count("{r.column_name}"), '
            f'count(DISTINCT "{r.column_name}") FROM {r.table_name}').fetchone()
        assert (r.rows, r.nulls) == (rows, nulls), r
        assert _close(r.approx_distinct, exact), (r, exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_customer_estimates(spark, folder):
    path = data_dir(folder)
    exact = {m: (lines, n) for m, lines, n in duck(path).execute(
        f"SELECT CAST(date_trunc('month', d) AS DATE), count(*), count(DISTINCT sls_cust_id) "
        f"FROM (SELECT *, {sql_date('sls_order_dt')} AS d FROM crm_sales_details) t "
        f"WHERE d IS NOT NULL GROUP BY 1").fetchall()}
    got = {r.month: (r.lines, r.approx_customers)
           for r in jobs.approx_monthly_customers(spark, path).collect()}
    assert set(got) == set(exact)
    for month, (lines, estimate) in got.items():
        assert lines == exact[month][0]
        assert _close(estimate, exact[month][1]), (month, estimate, exact[month])


def test_preview_returns_rows_of_the_table(spark):
    path = data_dir("odd")
    rows = [tuple(r) for r in jobs.preview(spark, path).collect()]
    assert len(rows) == 10
    table = duck(path).execute("SELECT * FROM crm_sales_details").fetchall()
    counts = {}
    for r in table:
        counts[r] = counts.get(r, 0) + 1
    for r in rows:
        assert counts.get(r, 0) > 0
        counts[r] -= 1


def test_load_report(spark):
    path = data_dir("odd")
    con = duck(path)
    report = {r.table_name: r for r in jobs.load_report(spark, path).collect()}
    assert set(report) == set(LAYER_SCHEMAS["bronze"]) | {"batch"}
    for name in LAYER_SCHEMAS["bronze"]:
        assert report[name].rows_loaded == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert 0 <= report[name].seconds <= report["batch"].seconds
    failed = con.execute("SELECT " + " + ".join(
        f"count(*) FILTER (WHERE {sql_failed_text(c)})"
        for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")) + " FROM crm_sales_details").fetchone()[0]
    assert report["crm_sales_details"].failed_values == failed > 0
    assert report["batch"].failed_values == failed
    assert report["batch"].rows_loaded == sum(report[n].rows_loaded for n in LAYER_SCHEMAS["bronze"])


def test_describe_layer_lists_declared_schemas(spark):
    got = {}
    for r in jobs.describe_layer(spark, data_dir("sf0.001")).collect():
        got.setdefault((r.layer, r.table_name), []).append((r.position, r.column_name, r.data_type))
    expected = {(layer, table): [(i, f.name, f.dataType.simpleString())
                                 for i, f in enumerate(schema.fields, start=1)]
                for layer, tables in LAYER_SCHEMAS.items() for table, schema in tables.items()}
    assert {k: sorted(v) for k, v in got.items()} == expected
