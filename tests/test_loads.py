"""Loads: CSV feeds, failed feeds, reruns, published runs and stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brickyard.plans import jobs, refresh
from brickyard.plans.silver import clean_sales_columns
from brickyard.schemas import FEED_ORDER, GOLD_SCHEMAS, SILVER_SCHEMAS
from brickyard.sources import catalog
from brickyard.sources.feeds import read_feed, read_raw
from brickyard.sources.store import TableStore, new_run_id
from brickyard.streaming import sales as sales_stream
from conftest import data_dir


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _fresh(scratch, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=scratch)


def _write_csv_feeds(spark, source, target):
    for name in FEED_ORDER:
        (read_raw(spark, source, name).coalesce(1).write
         .option("header", True).option("nullValue", "\\N")
         .option("quote", '"').option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{target}/{name}.csv"))


def test_csv_feeds_give_the_same_warehouse(spark, scratch):
    source = data_dir("sf0.001")
    feeds = _fresh(scratch, "csv")
    _write_csv_feeds(spark, source, feeds)
    wh = _fresh(scratch, "wh")
    from_csv = refresh.warehouse_refresh(spark, feeds, wh, fmt="csv", multi_line=True)
    from_parquet = refresh.warehouse_refresh(spark, source, wh)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert _bag(from_csv.gold(name)) == _bag(from_parquet.gold(name)), name
    for name in FEED_ORDER:
        assert _bag(from_csv.bronze(name)) == _bag(from_parquet.bronze(name)), name
    csv_report = {r.table_name: r for r in from_csv.store.read("audit", "load_report", from_csv.run_id).collect()}
    pq_report = {r.table_name: r for r in from_parquet.store.read("audit", "load_report", from_parquet.run_id).collect()}
    assert {k: (v.rows_loaded, v.failed_values) for k, v in csv_report.items()} == \
        {k: (v.rows_loaded, v.failed_values) for k, v in pq_report.items()}


def test_bad_csv_values_become_null_and_are_counted(spark, scratch):
    feeds = _fresh(scratch, "badcsv")
    os.makedirs(f"{feeds}/crm_cust_info.csv")
    # Made-up rows for the test: one unreadable id and one impossible date.
    with open(f"{feeds}/crm_cust_info.csv/part-0.csv", "w") as f:
        f.write("cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n")
        f.write('1,"AW1","A, B",x,M,F,2020-01-02\n')
        f.write('x1,"AW2",\\N,"",S,M,2020-02-30\n')
    rows = sorted(read_feed(spark, feeds, "crm_cust_info", "csv").collect(), key=repr)
    assert [tuple(r) for r in rows] == sorted([
        (1, "AW1", "A, B", "x", "M", "F", dt.date(2020, 1, 2), 0),
        (None, "AW2", None, "", "S", "M", None, 2)], key=repr)


def test_failed_feed_keeps_previous_tables_readable(spark, scratch):
    source = data_dir("sf0.001")
    wh = _fresh(scratch, "fail")
    store = TableStore(spark, wh)
    good = new_run_id()
    refresh.load_bronze(spark, source, store, good)
    broken = _fresh(scratch, "broken")
    for name in FEED_ORDER:
        df = read_raw(spark, source, name)
        if name == "crm_prd_info":
            df = df.drop("prd_cost")
        df.write.parquet(f"{broken}/{name}.parquet")
    bad = new_run_id()
    with pytest.raises(ValueError):
        refresh.load_bronze(spark, broken, store, bad)
    assert store.current_version("bronze", "crm_prd_info") == good
    assert store.current_version("bronze", "crm_cust_info") == bad
    assert store.read("bronze", "crm_prd_info").count() == read_raw(spark, source, "crm_prd_info").count()
    assert store.current_version("bronze", "crm_sales_details") == good
    report = [r.table_name for r in store.read("audit", "load_report", bad).collect()]
    assert report == ["crm_cust_info"]


def test_reloads_replace_instead_of_appending(spark, scratch):
    source = data_dir("sf0.001")
    wh = _fresh(scratch, "rerun")
    first = {r.table_name: r.rows_loaded for r in jobs.load_bronze(spark, source, wh).collect()}
    second = {r.table_name: r.rows_loaded for r in jobs.load_bronze(spark, source, wh).collect()}
    assert first == second
    assert first == {n: read_raw(spark, source, n).count() for n in FEED_ORDER}
    silver_first = _bag(jobs.load_silver(spark, source, wh))
    assert _bag(jobs.load_silver(spark, source, wh)) == silver_first


def test_published_run_is_reused_and_schemas_are_declared(spark, scratch):
    source = data_dir("sf0.001")
    wh = _fresh(scratch, "publish")
    run = refresh.warehouse_refresh(spark, source, wh)
    assert refresh.current_run(spark, source, wh).run_id == run.run_id
    for name, schema in GOLD_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in run.gold(name).schema.fields] == \
            [(f.name, f.dataType) for f in schema.fields]
    for name, schema in SILVER_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in run.silver(name).schema.fields] == \
            [(f.name, f.dataType) for f in schema.fields]
    described = jobs.describe_layer(spark, source, wh)
    assert described.filter(F.col("layer") == "gold").count() == sum(
        len(s.fields) for s in GOLD_SCHEMAS.values())
    stamps = run.silver("crm_cust_info").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_streams_resume_without_loss_or_repeats(spark, scratch):
    source = data_dir("sf0.001")
    lines = read_raw(spark, source, "crm_sales_details")
    landing = _fresh(scratch, "landing")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{landing}/part-1")
    out = _fresh(scratch, "stream")
    clean = dict(target=f"{out}/clean", checkpoint=f"{out}/clean_ckpt")
    daily = dict(target=f"{out}/daily", checkpoint=f"{out}/daily_ckpt")
    sales_stream.stream_clean_sales(spark, f"{landing}/*", **clean).awaitTermination()
    sales_stream.stream_daily_revenue(spark, f"{landing}/*", **daily).awaitTermination()
    second.write.parquet(f"{landing}/part-2")
    for _ in range(2):
        sales_stream.stream_clean_sales(spark, f"{landing}/*", **clean).awaitTermination()
        sales_stream.stream_daily_revenue(spark, f"{landing}/*", **daily).awaitTermination()
    expected = lines.select(*clean_sales_columns())
    assert _bag(spark.read.parquet(clean["target"])) == _bag(expected)
    totals = sales_stream.latest_totals(spark, daily["target"])
    assert _bag(totals) == _bag(sales_stream.daily_totals(expected))


def test_readers_by_name_follow_what_is_published(spark, scratch):
    source = data_dir("sf0.001")
    wh = _fresh(scratch, "catalog")
    first = refresh.warehouse_refresh(spark, source, wh)
    assert _bag(spark.table("gold.fact_sales")) == _bag(first.gold("fact_sales"))
    assert _bag(spark.table("gold.sales_star")) == _bag(jobs.sales_star(spark, source, wh))
    assert set(catalog.current_versions(spark).values()) >= {first.run_id}
    assert {t.name for t in spark.catalog.listTables("bronze")} == set(FEED_ORDER)
    stamp = spark.table("silver.erp_cust_az12").first().dwh_create_date
    time.sleep(1.1)  # load times are whole seconds
    jobs.silver_demographics(spark, source, wh)
    assert spark.table("silver.erp_cust_az12").first().dwh_create_date > stamp
    jobs.rename_column(spark, source, warehouse=wh)
    assert "cst_gender" in spark.table("bronze.crm_cust_info").columns
    jobs.load_bronze(spark, source, wh)
    assert "cst_gndr" in spark.table("bronze.crm_cust_info").columns
    assert spark.table("bronze.crm_cust_info").count() == first.bronze("crm_cust_info").count()


def test_a_publish_that_stops_shows_one_run(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    wh = _fresh(scratch, "stopped")
    refresh.warehouse_refresh(spark, source, wh)
    tables = ("fact_sales", "dim_customers", "dim_products")

    def shown():
        """The run whose files each gold view reads."""
        return {spark.table(f"gold.{t}").selectExpr("input_file_name() as f").first().f.split("/")[-2] for t in tables}

    before = shown()
    assert len(before) == 1
    register = catalog._register_version

    def stops(session, store, layer, table, *rest):
        if table == "dim_products":
            raise RuntimeError("stopped")
        return register(session, store, layer, table, *rest)

    monkeypatch.setattr(catalog, "_register_version", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.warehouse_refresh(spark, source, wh)
    assert shown() == before
    monkeypatch.undo()
    after = refresh.warehouse_refresh(spark, source, wh)
    assert shown() == {after.run_id}


def test_checks_of_cleaned_tables_do_not_refresh_the_warehouse(spark, scratch):
    source = data_dir("odd")
    wh = _fresh(scratch, "unbuilt")
    assert jobs.dq_gender_labels(spark, source, wh).count() == 0
    assert jobs.dq_key_coverage(spark, source, wh).count() == 1
    store = TableStore(spark, wh)
    assert store.published_run() is None and not store.tables("bronze")
