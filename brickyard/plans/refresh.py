"""Warehouse runs: raw load, cleaning and publishing, in that order.

A *run* writes one version of every table it touches, all under one run id,
and is *published* once every table is written.  Readers of gold (reports,
checks) resolve all tables from one published run, so a fact never meets
dimensions from another run.

Restarts: a run that stops part-way is never published; the next call starts
a new run from the raw load, and the previous published run stays readable
throughout.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses
import datetime as dt
import hashlib
import logging
import pathlib
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brickyard.config import ensure_checkpoint_dir, resolve_as_of, warehouse_root
from brickyard.plans import gold, silver
from brickyard.schemas import FEED_ORDER, schema_from_text
from brickyard.sources.catalog import publish_catalog
from brickyard.sources.feeds import feed_path, read_feed
from brickyard.sources.store import TableStore, new_run_id

log = logging.getLogger(__name__)

REPORT_SCHEMA = schema_from_text("table_name string, rows_loaded bigint, failed_values bigint, seconds bigint")
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Independent table builds submitted at once (cleaned tables, dimensions).
MAX_CONCURRENT_JOBS = 6


@dataclasses.dataclass
class Run:
    """One run's tables in a store."""

    store: TableStore
    run_id: str
    as_of: dt.datetime

    def table(self, layer: str, name: str) -> DataFrame:
        return self.store.read(layer, name, self.run_id)

    def bronze(self, name: str) -> DataFrame:
        return self.table("bronze", name)

    def silver(self, name: str) -> DataFrame:
        return self.table("silver", name)

    def gold(self, name: str) -> DataFrame:
        return self.table("gold", name)


def open_store(spark: SparkSession, warehouse: str | None = None) -> TableStore:
    store = TableStore(spark, warehouse_root(spark, warehouse))
    ensure_checkpoint_dir(spark, store.root)
    return store


def code_version() -> str:
    """Hash of the package's source, so stored results of other code are not reused."""
    digest = hashlib.sha1()
    for path in sorted(pathlib.Path(__file__).resolve().parents[1].rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def source_state(store: TableStore, feeds_root: str, fmt: str, as_of: dt.datetime) -> str:
    """Hash of the feed files, the run's as_of and the code version."""
    files = store.fingerprint([feed_path(feeds_root, n, fmt) for n in FEED_ORDER])
    digest = hashlib.sha1(repr((files, fmt, as_of.isoformat(), code_version())).encode())
    return digest.hexdigest()[:16]


# -- raw layer -----------------------------------------------------------------
def load_bronze(spark: SparkSession, feeds_root: str, store: TableStore, run_id: str,
                fmt: str = "parquet", multi_line: bool = False,
                on_loaded=None) -> list[tuple[str, int, int, int]]:
    """Load the six feeds, in order, as the run's raw tables.

    Returns ``(table_name, rows_loaded, failed_values, seconds)`` per feed,
    measured while writing (one pass).  The first failing feed is logged and
    re-raised; later feeds are not touched and earlier versions stay readable.
    The report, with the tables loaded so far, is written as the run's
    ``audit.load_report`` table either way; a completed load adds a ``batch``
    row.  ``on_loaded(name)``, if given, is called as soon as a table is
    committed, so later work on it can start while the next feed loads.
    """
    report: list[tuple[str, int, int, int]] = []
    started = time.monotonic()
    try:
        for name in FEED_ORDER:
            t0 = time.monotonic()
            obs = Observation(f"load_{name}")
            df = read_feed(spark, feeds_root, name, fmt, multi_line)
            observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                                  F.sum("_failed_values").alias("failed"))
            store.write(observed.drop("_failed_values"), "bronze", name, run_id)
            metrics = obs.get
            report.append((name, int(metrics["rows"]), int(metrics["failed"] or 0),
                           int(time.monotonic() - t0)))
            if on_loaded is not None:
                on_loaded(name)
    except Exception:
        log.error("raw load of %s failed; later feeds were not loaded", name)
        _write_report(spark, store, run_id, report)
        raise
    total = ("batch", sum(r[1] for r in report), sum(r[2] for r in report),
             int(time.monotonic() - started))
    report.append(total)
    _write_report(spark, store, run_id, report)
    return report


def _write_report(spark: SparkSession, store: TableStore, run_id: str, rows) -> None:
    store.write(spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1), "audit", "load_report",
                run_id)


# -- cleaned layer -------------------------------------------------------------
def _run_concurrently(tasks: dict) -> dict:
    """Run independent Spark jobs from a small thread pool; the first error is raised.

    The jobs share the cluster, so short jobs overlap instead of waiting for
    each other's scheduling and commit overhead.
    """
    with concurrent.futures.ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_silver(store: TableStore, run_id: str, raw_of, as_of: dt.datetime,
                load_time: dt.datetime) -> None:
    """Write the six cleaned tables of the run from ``raw_of(name)``, concurrently.

    Each table is written to its own new version folder, so a failure leaves
    every previous version readable; the run is then not published.
    """
    def build(name: str):
        return lambda: store.write(silver.build_silver(name, raw_of(name), as_of, load_time),
                                   "silver", name, run_id)

    _run_concurrently({name: build(name) for name in FEED_ORDER})


# -- gold layer ----------------------------------------------------------------
def publish_gold(store: TableStore, run_id: str) -> None:
    """Write both dimensions, then the fact built from the stored dimensions."""
    def s(name: str) -> DataFrame:
        return store.read("silver", name, run_id)

    _run_concurrently({
        "dim_customers": lambda: store.write(gold.dim_customers(
            s("crm_cust_info"), s("erp_cust_az12"), s("erp_loc_a101"), store.root), "gold", "dim_customers", run_id),
        "dim_products": lambda: store.write(gold.dim_products(
            s("crm_prd_info"), s("erp_px_cat_g1v2"), store.root), "gold", "dim_products", run_id),
    })
    fact = gold.fact_sales(s("crm_sales_details"), store.read("gold", "dim_products", run_id),
                           store.read("gold", "dim_customers", run_id))
    store.write(fact, "gold", "fact_sales", run_id)


# -- whole runs ----------------------------------------------------------------
def warehouse_refresh(spark: SparkSession, feeds_root: str, warehouse: str | None = None,
                      as_of: dt.datetime | str | None = None, fmt: str = "parquet",
                      multi_line: bool = False) -> Run:
    """Refresh raw, cleaned and gold layers in one run and publish it.

    Each raw table is cleaned as soon as it is loaded, while the next feed
    loads; readers only ever see published runs, so a run that fails part-way
    exposes none of its tables.

    Publishing marks the run complete in the store and registers its tables in
    the session catalog (namespaces ``bronze``, ``silver``, ``gold``).
    """
    as_of = resolve_as_of(spark, as_of)
    store = open_store(spark, warehouse)
    state = source_state(store, feeds_root, fmt, as_of)
    run_id = new_run_id()
    load_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    with concurrent.futures.ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        cleaning = []

        def build(name: str) -> None:
            raw = store.read("bronze", name, run_id)
            store.write(silver.build_silver(name, raw, as_of, load_time), "silver", name, run_id)

        def clean(name: str) -> None:
            # Building a table may run jobs of its own, which must not hold up the next feed.
            cleaning.append(pool.submit(build, name))

        load_bronze(spark, feeds_root, store, run_id, fmt, multi_line, on_loaded=clean)
        for done in cleaning:
            done.result()
    publish_gold(store, run_id)
    store.publish(run_id, state)
    publish_catalog(spark, store, run_id)
    return Run(store, run_id, as_of)


def published_run(spark: SparkSession, feeds_root: str, warehouse: str | None = None,
                  as_of: dt.datetime | str | None = None, fmt: str = "parquet") -> Run | None:
    """The newest published run for these feeds, as_of and code, if there is one."""
    as_of = resolve_as_of(spark, as_of)
    store = open_store(spark, warehouse)
    run_id = store.published_run(source_state(store, feeds_root, fmt, as_of))
    return None if run_id is None else Run(store, run_id, as_of)


def current_run(spark: SparkSession, feeds_root: str, warehouse: str | None = None,
                as_of: dt.datetime | str | None = None, fmt: str = "parquet") -> Run:
    """The newest published run for these feeds, as_of and code; refreshed if none."""
    run = published_run(spark, feeds_root, warehouse, as_of, fmt)
    if run is not None:
        return run
    return warehouse_refresh(spark, feeds_root, warehouse, as_of, fmt)


def table_sizes(run: Run, tables: list[tuple[str, str]]) -> DataFrame:
    """``layer, table_name, rows`` for the run's tables, counted by Spark."""
    parts = [run.table(layer, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
             for layer, name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
