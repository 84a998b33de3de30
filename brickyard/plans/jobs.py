"""Runnable warehouse jobs: each takes a Spark session and the folder holding
the six raw feeds, and returns its result as a DataFrame.

Optional keyword arguments:

* ``warehouse`` - root of the stored layers (default: see :mod:`brickyard.config`);
* ``as_of`` - the run's reference time (default: ``spark.brickyard.asOf`` or
  the feeds' cut-off).

Jobs that read the star schema use the newest *published* run for the same
feeds, as_of and code version, and refresh the warehouse first when there is
none; jobs that load a layer always write a new run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.config import resolve_as_of
from brickyard.functions.text import contains_ignore_case
from brickyard.operators.profile import column_profile
from brickyard.plans import behaviour, checks, costing, forecast, gold, refresh, reports
from brickyard.plans import silver as silver_sql
from brickyard.plans.silver import build_silver
from brickyard.schemas import FEED_ORDER, LAYER_SCHEMAS, RAW_SCHEMAS, schema_from_text
from brickyard.sources.catalog import publish_versions
from brickyard.sources.feeds import feed_path, read_raw, read_side_table
from brickyard.sources.store import LAYERS, TableStore, new_run_id
from brickyard.streaming import sales as sales_stream

GOLD_TABLES = refresh.GOLD_TABLES

# The example search text of the customer search job.
DEFAULT_SEARCH = "mar"


def _raw(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in names}


def _run(spark, root, warehouse=None, as_of=None) -> refresh.Run:
    return refresh.current_run(spark, root, warehouse, as_of)


def _cleaned(spark, root, warehouse=None, as_of=None) -> Callable[[str], DataFrame]:
    """Cleaned tables by name: those of the published run, or else cleaned from their feed, one by one."""
    run = refresh.published_run(spark, root, warehouse, as_of)
    if run is not None:
        return run.silver
    refresh.open_store(spark, warehouse)
    return lambda name: build_silver(name, read_raw(spark, root, name), resolve_as_of(spark, as_of), _now())


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# -- loads ----------------------------------------------------------------------
def load_bronze(spark: SparkSession, root: str, warehouse: str | None = None,
                fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    """Load the six feeds into a new raw-layer version; rows now in each raw table.

    ``fmt="csv"`` reads comma-separated feeds (``<root>/<table>.csv``).
    """
    store = refresh.open_store(spark, warehouse)
    run_id = new_run_id()
    refresh.load_bronze(spark, root, store, run_id, fmt, multi_line)
    publish_versions(spark, store, {("bronze", n): run_id for n in FEED_ORDER})
    run = refresh.Run(store, run_id, resolve_as_of(spark))
    return refresh.table_sizes(run, [("bronze", n) for n in FEED_ORDER]) \
        .select("table_name", F.col("rows").alias("rows_loaded"))


def load_report(spark: SparkSession, root: str, warehouse: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Load the raw layer and return the run's stored load report."""
    store = refresh.open_store(spark, warehouse)
    run_id = new_run_id()
    refresh.load_bronze(spark, root, store, run_id, fmt)
    publish_versions(spark, store, {("bronze", n): run_id for n in FEED_ORDER})
    return store.read("audit", "load_report", run_id)


def _silver_job(spark, root, name, warehouse=None, as_of=None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    store = refresh.open_store(spark, warehouse)
    run_id = new_run_id()
    store.write(build_silver(name, read_raw(spark, root, name), as_of, _now()), "silver", name, run_id)
    publish_versions(spark, store, {("silver", name): run_id})
    return store.read("silver", name, run_id)


def silver_customers(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean CRM customers into one current row per valid id, and store them."""
    return _silver_job(spark, root, "crm_cust_info", warehouse, as_of)


def silver_products(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean CRM product versions with rebuilt validity ranges, and store them."""
    return _silver_job(spark, root, "crm_prd_info", warehouse, as_of)


def silver_sales(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean sales lines (typed dates, repaired amounts and prices), and store them."""
    return _silver_job(spark, root, "crm_sales_details", warehouse, as_of)


def silver_demographics(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean ERP demographics, and store them."""
    return _silver_job(spark, root, "erp_cust_az12", warehouse, as_of)


def silver_locations(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean ERP locations, and store them."""
    return _silver_job(spark, root, "erp_loc_a101", warehouse, as_of)


def silver_categories(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Clean ERP product categories, and store them."""
    return _silver_job(spark, root, "erp_px_cat_g1v2", warehouse, as_of)


def load_silver(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Write all six cleaned tables in one run; rows per cleaned table."""
    as_of = resolve_as_of(spark, as_of)
    store = refresh.open_store(spark, warehouse)
    run_id = new_run_id()
    refresh.load_silver(store, run_id, lambda n: read_raw(spark, root, n), as_of, _now())
    publish_versions(spark, store, {("silver", n): run_id for n in FEED_ORDER})
    run = refresh.Run(store, run_id, as_of)
    return refresh.table_sizes(run, [("silver", n) for n in FEED_ORDER]).select("table_name", "rows")


def warehouse_refresh(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Refresh raw, cleaned and gold layers in one published run; rows per stored table."""
    run = refresh.warehouse_refresh(spark, root, warehouse, as_of)
    tables = [("bronze", n) for n in FEED_ORDER] + [("silver", n) for n in FEED_ORDER] \
        + [("gold", n) for n in GOLD_TABLES]
    return refresh.table_sizes(run, tables)


# -- gold -----------------------------------------------------------------------
def dim_customers(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The customer dimension of the current published run."""
    return _run(spark, root, warehouse, as_of).gold("dim_customers")


def dim_products(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The product dimension of the current published run."""
    return _run(spark, root, warehouse, as_of).gold("dim_products")


def fact_sales(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The sales fact of the current published run."""
    return _run(spark, root, warehouse, as_of).gold("fact_sales")


def sales_star(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Every fact row with its customer and product attributes."""
    run = _run(spark, root, warehouse, as_of)
    return gold.sales_star(run.gold("fact_sales"), run.gold("dim_customers"),
                           run.gold("dim_products"))


def customer_history(spark, root, warehouse=None) -> DataFrame:
    """Every distinct CRM record of each valid customer as a dated version, and which is current."""
    store = refresh.open_store(spark, warehouse)
    return gold.customer_history(read_raw(spark, root, "crm_cust_info"), store.root)


def _gold3(spark, root, warehouse, as_of):
    run = _run(spark, root, warehouse, as_of)
    return run, run.gold("fact_sales"), run.gold("dim_customers"), run.gold("dim_products")


# -- reports --------------------------------------------------------------------
def explore_dimensions(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Each value of the main customer and product attributes with the number of dimension rows carrying it."""
    _, _, c, p = _gold3(spark, root, warehouse, as_of)
    return reports.explore_dimensions(c, p)


def date_range_summary(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """First and last order date, their distance in months, and the oldest and youngest birth date."""
    _, f, c, _ = _gold3(spark, root, warehouse, as_of)
    return reports.date_range_summary(f, c)


def sales_measures(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The key business measures in one row: revenue, units, average price, orders, lines, products, customers."""
    _, f, c, p = _gold3(spark, root, warehouse, as_of)
    return reports.sales_measures(f, c, p)


def sales_by_country(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Revenue, units, customers and orders per customer country."""
    _, f, c, _ = _gold3(spark, root, warehouse, as_of)
    return reports.sales_by_country(f, c)


def sales_by_category(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Revenue, units and products sold per product category and subcategory."""
    _, f, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.sales_by_category(f, p)


def top_products(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The five best-selling products by revenue, ties included."""
    _, f, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.top_products(f, p)


def top_customers(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """The ten best customers by revenue, ties included, with their order counts."""
    _, f, c, _ = _gold3(spark, root, warehouse, as_of)
    return reports.top_customers(f, c)


def monthly_sales_trend(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Revenue, units and customers per order month, with the change from the month before."""
    _, f, _, _ = _gold3(spark, root, warehouse, as_of)
    return reports.monthly_sales_trend(f)


def cumulative_sales(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Monthly revenue with its running total and three-month moving average."""
    _, f, _, _ = _gold3(spark, root, warehouse, as_of)
    return reports.cumulative_sales(f)


def category_share(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Each category's revenue and its share of all revenue in percent."""
    _, f, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.category_share(f, p)


def product_yearly_performance(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Each product's yearly revenue against its own average year and its previous year."""
    _, f, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.product_yearly_performance(f, p)


def customer_segments(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Customers per segment (VIP, Regular, New) by spend and months between first and last order."""
    _, f, _, _ = _gold3(spark, root, warehouse, as_of)
    return reports.customer_segments(f)


def product_cost_segments(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Products of the dimension per cost band."""
    _, _, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.product_cost_segments(p)


def customer_report(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """One summary row per customer: name, age, orders, revenue, units, first and last order, average order value."""
    run, f, c, _ = _gold3(spark, root, warehouse, as_of)
    return reports.customer_report(f, c, run.as_of)


def order_fulfilment(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Lines, shipped lines, average days to ship and to due date, and late lines per order month."""
    _, f, _, _ = _gold3(spark, root, warehouse, as_of)
    return reports.order_fulfilment(f)


def sales_at_product_version(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Every sales line with the product version valid on its order date, its cost and the line's margin."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return costing.sales_at_product_version(cleaned("crm_sales_details"), cleaned("crm_prd_info"))


def product_price_history(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Average, lowest and highest unit price per product and order month, against the cost valid at each order."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return costing.product_price_history(cleaned("crm_sales_details"), cleaned("crm_prd_info"))


def product_report(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """One summary row per product: category, cost, orders, customers, revenue, units, first and last sale, average selling price."""
    _, f, _, p = _gold3(spark, root, warehouse, as_of)
    return reports.product_report(f, p)


def layer_reconciliation(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Row counts of customers, products and sales in each layer of one run."""
    run = _run(spark, root, warehouse, as_of)
    entities = (("customers", "crm_cust_info", "dim_customers"),
                ("products", "crm_prd_info", "dim_products"),
                ("sales", "crm_sales_details", "fact_sales"))
    parts = []
    for entity, feed, gold_table in entities:
        counts = [run.table(layer, name).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(layer).alias("layer"), "rows")
                  for layer, name in (("bronze", feed), ("silver", feed), ("gold", gold_table))]
        stacked = counts[0].unionByName(counts[1]).unionByName(counts[2])
        parts.append(stacked.agg(
            F.sum(F.when(F.col("layer") == "bronze", F.col("rows"))).alias("raw_rows"),
            F.sum(F.when(F.col("layer") == "silver", F.col("rows"))).alias("silver_rows"),
            F.sum(F.when(F.col("layer") == "gold", F.col("rows"))).alias("gold_rows"))
            .select(F.lit(entity).alias("entity"), "*"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("entity", *[F.col(c).cast("bigint").alias(c)
                                  for c in ("raw_rows", "silver_rows", "gold_rows")],
                      (F.col("gold_rows") - F.col("silver_rows")).cast("bigint")
                      .alias("lost_or_gained"))


# -- checks on raw tables ---------------------------------------------------------
def dq_duplicate_keys(spark, root) -> DataFrame:
    """Customer ids held by more than one raw CRM record, with their counts (NULL is one id)."""
    return checks.dq_duplicate_keys(read_raw(spark, root, "crm_cust_info"), "cst_id")


def dq_primary_key(spark, root) -> DataFrame:
    """Product version ids that repeat in the raw feed, and the NULL id if present, with counts."""
    return checks.dq_primary_key(read_raw(spark, root, "crm_prd_info"), "prd_id")


def dq_key_records(spark, root) -> DataFrame:
    """Every raw record behind a customer id that occurs more than once, to see why it repeats."""
    return checks.dq_key_records(read_raw(spark, root, "crm_cust_info"), "cst_id")


def dq_untrimmed(spark, root) -> DataFrame:
    """Raw names, codes and category texts with leading or trailing spaces."""
    return checks.dq_untrimmed(_raw(spark, root, *checks.UNTRIMMED_COLUMNS))


def dq_domain_profile(spark, root) -> DataFrame:
    """Each distinct raw value of the coded columns with its row count and the column's number of distinct values."""
    return checks.dq_domain_profile(_raw(spark, root, *checks.CODED_COLUMNS))


def dq_accepted_values(spark, root) -> DataFrame:
    """Categories whose maintenance flag, once line breaks are removed, is neither Yes nor No."""
    return checks.dq_accepted_values(read_raw(spark, root, "erp_px_cat_g1v2"))


def dq_leftover_codes(spark, root) -> DataFrame:
    """Locations whose country would still be a raw code or blank after cleaning (expected empty)."""
    return checks.dq_leftover_codes(read_raw(spark, root, "erp_loc_a101"))


def dq_mapping_audit(spark, root) -> DataFrame:
    """Each distinct raw gender and country text beside the value the cleaning makes of it."""
    return checks.dq_mapping_audit(read_raw(spark, root, "erp_cust_az12"),
                                   read_raw(spark, root, "erp_loc_a101"))


def latest_customer_dates(spark, root) -> DataFrame:
    """Each valid customer id with its newest creation date (the first rank of a newest-first order)."""
    return checks.latest_customer_dates(read_raw(spark, root, "crm_cust_info"))


def dq_future_dates(spark, root, as_of=None) -> DataFrame:
    """Demographics rows whose birth date would still be in the future after cleaning (expected empty)."""
    return checks.dq_future_dates(read_raw(spark, root, "erp_cust_az12"), resolve_as_of(spark, as_of))


def dq_unmatched_keys(spark, root) -> DataFrame:
    """Raw location ids that, without hyphens, match no raw customer number."""
    return checks.dq_unmatched_keys(read_raw(spark, root, "erp_loc_a101"),
                                    read_raw(spark, root, "crm_cust_info"))


def dq_validity_range(spark, root) -> DataFrame:
    """Raw product versions whose delivered end date lies before their start date."""
    return checks.dq_validity_range(read_raw(spark, root, "crm_prd_info"))


def dq_version_sequence(spark, root) -> DataFrame:
    """Raw product versions whose next version, by version id, starts earlier than they do."""
    return checks.dq_version_sequence(read_raw(spark, root, "crm_prd_info"))


def dq_date_bounds(spark, root, as_of=None) -> DataFrame:
    """Sales lines whose order date is missing, unreadable, in the future, or before 2000-01-02."""
    return checks.dq_date_bounds(read_raw(spark, root, "crm_sales_details"),
                                 resolve_as_of(spark, as_of))


def dq_zero_dates(spark, root) -> DataFrame:
    """Sales lines whose ship or due date text is zero, missing or unreadable."""
    return checks.dq_zero_dates(read_raw(spark, root, "crm_sales_details"))


def dq_order_date_first(spark, root) -> DataFrame:
    """Sales lines ordered after their ship date or after their due date."""
    return checks.dq_order_date_first(read_raw(spark, root, "crm_sales_details"))


def dq_date_chain(spark, root) -> DataFrame:
    """Sales lines that break the order, ship, due date chain (late shipping included)."""
    return checks.dq_date_chain(read_raw(spark, root, "crm_sales_details"))


def dq_repair_preview(spark, root) -> DataFrame:
    """The load's amount and price repairs, shown for lines whose raw amount, quantity or price is missing or not positive."""
    return checks.dq_repair_preview(read_raw(spark, root, "crm_sales_details"))


def reconcile_strict(spark, root) -> DataFrame:
    """The strict alternative repair (amount = quantity x price) for inconsistent lines, as a report; never loaded."""
    return checks.reconcile_strict(read_raw(spark, root, "crm_sales_details"))


def sales_quarantine(spark, root, warehouse=None) -> DataFrame:
    """Store and return sales lines whose date texts cannot be read."""
    store = refresh.open_store(spark, warehouse)
    run_id = new_run_id()
    store.write(checks.sales_quarantine(read_raw(spark, root, "crm_sales_details")),
                "audit", "sales_quarantine", run_id)
    return store.read("audit", "sales_quarantine", run_id)


def customer_country_history(spark, root) -> DataFrame:
    """Dated periods in which successive location loads delivered each customer in a country."""
    return behaviour.customer_country_history(read_side_table(spark, root, "erp_loc_loads"))


def customer_retention(spark, root, as_of=None) -> DataFrame:
    """Customers of each first-order month that order again in each later month."""
    return behaviour.customer_retention(read_raw(spark, root, "crm_sales_details"), resolve_as_of(spark, as_of))


def demand_forecast(spark, root, first_month: dt.date = dt.date(2024, 10, 1), warehouse=None,
                    as_of=None) -> DataFrame:
    """Units each product will sell in ``first_month`` and the two months after it."""
    return forecast.demand_forecast(_cleaned(spark, root, warehouse, as_of)("crm_sales_details"), first_month)


def products_bought_together(spark, root) -> DataFrame:
    """Products ordered together, how often, and how much more often than by chance."""
    return behaviour.products_bought_together(read_raw(spark, root, "crm_sales_details"))


def returns_and_cancellations(spark, root) -> DataFrame:
    """Negative sales lines per product and month: returns, cancellations, entry errors or unclear."""
    return behaviour.returns_and_cancellations(read_raw(spark, root, "crm_sales_details"),
                                               read_side_table(spark, root, "crm_sales_notes"))


def approx_column_profile(spark, root) -> DataFrame:
    """Rows, NULLs and an estimated number of distinct values for every raw column, in one pass per table."""
    parts = [column_profile(read_raw(spark, root, n), n) for n in FEED_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_monthly_customers(spark, root) -> DataFrame:
    """Lines and an estimated number of distinct buying customers per order month."""
    return reports.approx_monthly_customers(read_raw(spark, root, "crm_sales_details"))


def preview(spark, root, table: str = "crm_sales_details", n: int = 10) -> DataFrame:
    """A few rows of a raw table for a quick look."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(feed_path(root, table)).limit(n)


# -- checks on cleaned and gold tables ----------------------------------------------
def dq_null_values(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Which of the listed raw and cleaned columns hold any NULL."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    tables = {(layer, t): (read_raw(spark, root, t) if layer == "bronze" else cleaned(t))
              for layer, t, _ in checks.NULL_CHECKED_COLUMNS}
    return checks.dq_null_values(tables)


def dq_key_coverage(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Cleaned demographics rows whose customer number matches a cleaned customer, and all rows."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return checks.dq_key_coverage(cleaned("erp_cust_az12"), cleaned("crm_cust_info"))


def dq_join_fanout(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Customer and product ids that become repeated after the dimension enrichment joins."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return checks.dq_join_fanout(cleaned("crm_cust_info"), cleaned("erp_cust_az12"),
                                 cleaned("erp_loc_a101"), cleaned("crm_prd_info"),
                                 cleaned("erp_px_cat_g1v2"))


def dq_source_conflicts(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Distinct CRM and ERP gender pairs that disagree, with the gender the dimension resolves."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return checks.dq_source_conflicts(cleaned("crm_cust_info"), cleaned("erp_cust_az12"))


def dq_leftover_prefix(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Cleaned demographics customer numbers that still start with NAS."""
    return checks.dq_leftover_prefix(_cleaned(spark, root, warehouse, as_of)("erp_cust_az12"))


def dq_gender_labels(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Cleaned demographics rows whose gender is not one of the three labels (expected empty)."""
    return checks.dq_gender_labels(_cleaned(spark, root, warehouse, as_of)("erp_cust_az12"))


def dq_amount_identity(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Cleaned sales lines whose amount is missing, not positive, or not quantity x price."""
    return checks.dq_amount_identity(
        _cleaned(spark, root, warehouse, as_of)("crm_sales_details"))


def dq_positive(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """NULL, zero or negative values in cleaned cost and raw amount, quantity and price, per column."""
    cleaned = _cleaned(spark, root, warehouse, as_of)
    return checks.dq_positive(cleaned("crm_prd_info"), read_raw(spark, root, "crm_sales_details"))


def dq_referential_integrity(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Fact rows whose product or customer key finds no dimension row, naming the missing dimension."""
    _, f, c, p = _gold3(spark, root, warehouse, as_of)
    return checks.dq_referential_integrity(f, p, c)


def dq_current_product_clash(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Product numbers held by more than one product-dimension row, which doubles their sales in the fact."""
    return checks.dq_current_product_clash(_run(spark, root, warehouse, as_of).gold("dim_products"))


def dq_surrogate_keys(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Per dimension: rows, distinct keys, smallest and largest key and NULL keys (a correct build has keys 1..N)."""
    _, _, c, p = _gold3(spark, root, warehouse, as_of)
    return checks.dq_surrogate_keys(c, p)


def dq_row_counts(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Rows and rows with a first-column value for every raw and cleaned table of the current run."""
    run = _run(spark, root, warehouse, as_of)
    tables = {(layer, n): run.table(layer, n) for layer in ("bronze", "silver") for n in FEED_ORDER}
    return checks.dq_row_counts(tables)


def dq_scorecard(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Store and return the scorecard of the row-level sales and product checks."""
    store = refresh.open_store(spark, warehouse)
    card = checks.dq_scorecard(read_raw(spark, root, "crm_sales_details"),
                               _cleaned(spark, root, warehouse, as_of)("crm_sales_details"),
                               read_raw(spark, root, "crm_prd_info"), resolve_as_of(spark, as_of))
    run_id = new_run_id()
    store.write(card.coalesce(1), "audit", "dq_scorecard", run_id)
    return store.read("audit", "dq_scorecard", run_id)


def customer_search(spark, root, q: str = DEFAULT_SEARCH, warehouse=None, as_of=None) -> DataFrame:
    """Cleaned customers whose first or last name contains ``q`` (any letter case)."""
    cust = _cleaned(spark, root, warehouse, as_of)("crm_cust_info")
    return cust.filter(contains_ignore_case("cst_firstname", q)
                       | contains_ignore_case("cst_lastname", q)).drop("dwh_create_date")


# -- catalog --------------------------------------------------------------------
DESCRIBE_SCHEMA = schema_from_text(
    "layer string, table_name string, position int, column_name string, data_type string")


def describe_layer(spark, root, warehouse=None, as_of=None) -> DataFrame:
    """Columns and types of every stored table of each layer of the current published run."""
    run = _run(spark, root, warehouse, as_of)
    rows = [(layer, table, at, column.name, column.dataType.simpleString())
            for layer in LAYERS for table in sorted(LAYER_SCHEMAS[layer])
            for at, column in enumerate(run.table(layer, table).schema.fields, start=1)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def rename_stored_column(store: TableStore, layer: str, table: str, old: str, new: str,
                         run_id: str | None = None) -> str:
    """Write a new version of ``layer.table`` with one column renamed; returns its run id.

    Readers of the table see it under its old name until the new version is written, and
    then whole under the new one.
    """
    current = store.read(layer, table)
    if old not in current.columns:
        raise ValueError(f"{layer}.{table} has no column {old!r}")
    if new in current.columns:
        raise ValueError(f"{layer}.{table} already has a column {new!r}")
    run_id = run_id or new_run_id()
    renamed = current.withColumnRenamed(old, new)
    store.write(renamed, layer, table, run_id)
    publish_versions(store.spark, store, {(layer, table): run_id}, {(layer, table): renamed.schema})
    return run_id


def rename_column(spark, root, table: str = "crm_cust_info", old: str = "cst_gndr",
                  new: str = "cst_gender", warehouse=None) -> DataFrame:
    """Load a raw table, rename one of its columns in place, and return it as stored."""
    store = refresh.open_store(spark, warehouse)
    store.write(read_raw(spark, root, table), "bronze", table, new_run_id())
    run_id = rename_stored_column(store, "bronze", table, old, new)
    return store.read("bronze", table, run_id)


# -- streaming --------------------------------------------------------------------
def _stream_dirs(spark, source: str, warehouse, job) -> tuple[str, str]:
    """Table and checkpoint folders of a stream: one per source location, so files that arrive
    later are picked up by the same stream, whatever changed in the code since."""
    store = refresh.open_store(spark, warehouse)
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    base = f"{store.root}/streams/{job}/{key}"
    return f"{base}/table", f"{base}/_checkpoint"


def sales_stream_silver(spark, root, warehouse=None) -> DataFrame:
    """Clean arriving sales files into an append-only table; returns the table."""
    source = sales_stream.stream_source(spark, feed_path(root, sales_stream.SALES))
    target, checkpoint = _stream_dirs(spark, source, warehouse, "sales_stream_silver")
    query = sales_stream.stream_clean_sales(spark, source, target, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(target)


def daily_revenue_stream(spark, root, warehouse=None) -> DataFrame:
    """Keep daily totals of arriving sales lines; returns the latest totals."""
    source = sales_stream.stream_source(spark, feed_path(root, sales_stream.SALES))
    target, checkpoint = _stream_dirs(spark, source, warehouse, "daily_revenue_stream")
    query = sales_stream.stream_daily_revenue(spark, source, target, checkpoint)
    query.awaitTermination()
    return sales_stream.latest_totals(spark, target)



# -- job results in SQL (DuckDB dialect) over the raw tables, for tests ----------
_WITH_SILVER = f"WITH {silver_sql.SILVER_CTES}\n"

RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {n}" for n in FEED_ORDER)

CLEANED_ROW_COUNTS_SQL = silver_sql.SILVER_ROW_COUNTS_SQL

STORED_TABLE_SIZES_SQL = f"WITH {gold.WAREHOUSE_CTES}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{n}' AS table_name, count(*) AS \"rows\" FROM {n}"
     for n in FEED_ORDER]
    + [f"SELECT 'silver', '{n}', count(*) FROM {silver_sql.SILVER_CTE_OF[n]}" for n in FEED_ORDER]
    + [f"SELECT 'gold', '{n}', count(*) FROM {n}" for n in GOLD_TABLES])

LAYER_RECONCILIATION_SQL = f"WITH {gold.WAREHOUSE_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{entity}' AS entity, (SELECT count(*) FROM {raw}) AS raw_rows, "
    f"(SELECT count(*) FROM {cleaned}) AS silver_rows, (SELECT count(*) FROM {gold_table}) AS gold_rows, "
    f"(SELECT count(*) FROM {gold_table}) - (SELECT count(*) FROM {cleaned}) AS lost_or_gained"
    for entity, raw, cleaned, gold_table in (
        ("customers", "crm_cust_info", "silver_customers", "dim_customers"),
        ("products", "crm_prd_info", "silver_products", "dim_products"),
        ("sales", "crm_sales_details", "silver_sales", "fact_sales")))

RENAMED_CUSTOMER_GENDER_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr AS cst_gender,
       cst_create_date
FROM crm_cust_info"""

CUSTOMER_NAME_SEARCH_SQL = _WITH_SILVER + f"""
SELECT * FROM silver_customers
WHERE contains(lower(cst_firstname), '{DEFAULT_SEARCH}') OR contains(lower(cst_lastname), '{DEFAULT_SEARCH}')"""

STREAMED_CLEAN_SALES_SQL = silver_sql.CLEANED_SALES_SQL

DAILY_REVENUE_SQL = _WITH_SILVER + """
SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales GROUP BY sls_order_dt"""
