"""Shared fixtures: one local Spark session per test run, writing to a fresh
scratch folder, and helpers to compare DataFrames with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
         "erp_loc_a101", "erp_px_cat_g1v2", "crm_sales_notes", "erp_loc_loads")
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (SparkSession.builder.master("local[*]")
               .appName("brickyard-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "catalog"))
               .config("spark.brickyard.warehouse", os.path.join(scratch, "warehouse"))
               .config("spark.brickyard.asOf", AS_OF.isoformat())
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame holds the same multiset of rows and columns as the SQL result."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    assert df.columns == names
    actual = rows_of(df.collect())
    assert len(actual) == len(expected)
    assert actual == expected
