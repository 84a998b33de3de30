"""Demand forecast: better than a plain mean on held-out months, and blind to them."""

from __future__ import annotations

import datetime as dt

import pytest
from brickyard.functions.dates import month_start
from brickyard.plans import forecast, jobs
from conftest import data_dir
from pyspark.sql import functions as F

FIRST = dt.date(2024, 10, 1)


@pytest.mark.parametrize(("folder", "allowed"), [("sf0.001", 1.0), ("sf0.01", 0.95)])
def test_error_against_the_mean_of_a_year(spark, folder, allowed):
    sales = jobs.silver_sales(spark, data_dir(folder))
    found = {(r.product_number, r.month): r.forecast_units for r in forecast.demand_forecast(sales, FIRST).collect()}
    sold, mean = {}, {}
    for r in (sales.groupBy("sls_prd_key", month_start("sls_order_dt").alias("month"))
              .agg(F.sum("sls_quantity").alias("units")).collect()):
        sold[r.sls_prd_key, r.month] = r.units or 0
        if r.month and dt.date(2023, 10, 1) <= r.month < FIRST:
            mean[r.sls_prd_key] = mean.get(r.sls_prd_key, 0) + (r.units or 0) / 12
    plain = sum(abs(mean.get(p, 0) - sold.get((p, m), 0)) for p, m in found)
    error = sum(abs(units - sold.get(key, 0)) for key, units in found.items())
    assert error <= allowed * plain


def test_small_histories(spark):
    """Lines made up for the test: a new product, one that only returns, one sold long ago."""
    rows = [("new", dt.date(2024, 8, 3), 4), ("new", dt.date(2024, 9, 3), 2), ("new", dt.date(2024, 10, 1), 900),
            ("back", dt.date(2024, 9, 1), -5), ("old", dt.date(2001, 1, 1), 7), ("later", dt.date(2024, 11, 1), 7),
            ("empty", dt.date(2024, 9, 1), None), (None, dt.date(2024, 9, 1), 3), ("undated", None, 3)]
    sales = spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt date, sls_quantity long")
    found = forecast.demand_forecast(sales, FIRST).collect()
    assert {r.product_number: r.forecast_units for r in found} == {"new": 3.0, "back": 0.0, "old": 0.0, "empty": 0.0}
    assert len(found) == 12 and {r.month.month for r in found} == {10, 11, 12}
