"""Reports on how customers and orders behave over time, from the feeds and archived loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import as_of_date, month_index, month_start, parse_date_text
from brickyard.plans.silver import SILVER_CTES, clean_location_columns, sql_country, sql_date

FIRST_ORDER_DATE = dt.date(2000, 1, 2)  # earlier dates are entry errors
BLOCK_PRODUCTS = 256  # products of an order that one task pairs with as many others
NOTE_KINDS = {"R": "return", "C": "cancellation", "E": "error"}


def customer_country_history(loads: DataFrame) -> DataFrame:
    """Dated periods in which successive location loads delivered a customer in a country.

    A load without the pair ends its period; a later return starts a new one.
    """
    # A row per load date, so at most 366 for a year of loads.
    dates = loads.filter(F.col("load_dt").isNotNull()).select("load_dt").distinct()
    numbered = dates.select("load_dt", F.row_number().over(Window.orderBy("load_dt")).alias("load"),
                            F.max("load_dt").over(Window.partitionBy()).alias("newest"))
    seen = (loads.select(*clean_location_columns(), "load_dt").filter(F.col("cid").isNotNull()).distinct()
            .join(F.broadcast(numbered), "load_dt"))
    # Within an unbroken period load numbers rise as fast as row numbers.
    position = F.row_number().over(Window.partitionBy("cid", "cntry").orderBy("load"))
    return (seen.withColumn("period", F.col("load") - position)
            .groupBy(F.col("cid").alias("customer_number"), F.col("cntry").alias("country"), "period")
            .agg(F.min("load_dt").alias("from_load"), F.max("load_dt").alias("to_load"),
                 F.count(F.lit(1)).alias("loads"), F.max(F.col("load_dt") == F.col("newest")).alias("is_current"))
            .drop("period"))


def customer_retention(raw_sales: DataFrame, as_of: dt.datetime, low: dt.date = FIRST_ORDER_DATE) -> DataFrame:
    """Customers per month of first order that order again in each later month.

    Lines are reduced to a row per customer and month before anything else, so neither a busy
    customer nor a busy month weighs on one task.
    """
    ordered = parse_date_text("sls_order_dt")
    months = (raw_sales.select(F.col("sls_cust_id").alias("customer"), ordered.alias("day"))
              .filter((F.col("customer") != 0) & F.col("day").between(F.lit(low), as_of_date(as_of)))
              .select("customer", month_start("day").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer"))
    counted = (months.withColumn("cohort_month", first)
               .groupBy("cohort_month", (month_index("month") - month_index("cohort_month")).alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers")))
    # Everyone of a cohort orders in its first month, which is its largest.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_size", size)
            .withColumn("retention_pct", 100.0 * F.col("customers") / F.col("cohort_size")))


def products_bought_together(raw_sales: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products in the same orders, with their lift over chance.

    The products of an order are dealt into blocks of about ``block``, and each two blocks meet
    in a group of their own: an order of a few products is one group, a huge one many.  A group
    travels as one row and is paired where it arrives.
    """
    held = (raw_sales.select(F.col("sls_ord_num").alias("ord"), F.col("sls_prd_key").alias("product"))
            .dropna().distinct())
    sizes = held.groupBy("ord").agg(F.count(F.lit(1)).alias("products"))
    orders = sizes.count()
    several = sizes.filter("products > 1").select("ord", F.ceil(F.col("products") / block).alias("blocks"))
    placed = (held.join(several, "ord").withColumn("part", F.pmod(F.xxhash64("product"), "blocks"))
              .select("ord", "product", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                      .alias("other")))
    groups = (placed.groupBy("ord", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
              .agg(F.collect_list(F.struct("part", "product")).alias("items"))
              .repartition("ord", "low", "high"))
    # Two blocks give the pairs across them, a block with itself those within it.
    pairs = (groups.select("low", "high", "items", F.explode("items").alias("a"))
             .select("low", "high", "a", F.explode("items").alias("b"))
             .filter((F.col("a.part") < F.col("b.part"))
                     | ((F.col("low") == F.col("high")) & (F.col("a.product") < F.col("b.product"))))
             .groupBy(F.least("a.product", "b.product").alias("product_a"),
                      F.greatest("a.product", "b.product").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders")))
    alone = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")
    lift = F.col("orders").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def returns_and_cancellations(raw_sales: DataFrame, notes: DataFrame) -> DataFrame:
    """Negative sales lines per product, month and what their notes say they are.

    Notes are reduced to one row per order and product before they meet the lines.
    """
    code = F.upper(F.trim("nte_kind"))
    kind = F.coalesce(*[F.when(code == c, name) for c, name in NOTE_KINDS.items()])
    said = (notes.select(F.col("nte_ord_num").alias("_o"), F.col("nte_prd_key").alias("_p"), kind.alias("kind"))
            .dropna().groupBy("_o", "_p")
            .agg(F.when(F.min("kind") == F.max("kind"), F.min("kind")).alias("kind")))
    negative = raw_sales.filter((F.col("sls_quantity") < 0) | (F.col("sls_sales") < 0))
    lines = negative.join(said, (F.col("sls_ord_num") == F.col("_o")) & (F.col("sls_prd_key") == F.col("_p")), "left")
    return (lines.groupBy(F.col("sls_prd_key").alias("product_number"),
                          month_start(parse_date_text("sls_order_dt")).alias("month"),
                          F.coalesce("kind", F.lit("unclear")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.abs("sls_quantity")).alias("units"),
                 F.sum(F.abs("sls_sales")).alias("amount")))


# -- the same results in SQL (DuckDB dialect), for tests -------------------------
COUNTRY_PERIODS_SQL = f"""
WITH loads AS (SELECT load_dt, row_number() OVER (ORDER BY load_dt) AS n
               FROM (SELECT DISTINCT load_dt FROM erp_loc_loads WHERE load_dt IS NOT NULL)),
seen AS (SELECT DISTINCT replace(cid, '-', '') AS cid, {sql_country('cntry')} AS cntry, n, load_dt
         FROM erp_loc_loads JOIN loads USING (load_dt) WHERE cid IS NOT NULL),
marked AS (SELECT *, coalesce(n - lag(n) OVER w > 1, true) AS starts FROM seen
           WINDOW w AS (PARTITION BY cid, cntry ORDER BY n)),
periods AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY cid, cntry ORDER BY n) AS p FROM marked)
SELECT cid AS customer_number, cntry AS country, min(load_dt) AS from_load, max(load_dt) AS to_load,
       count(*) AS loads, max(load_dt) = (SELECT max(load_dt) FROM loads) AS is_current
FROM periods GROUP BY cid, cntry, p"""

RETENTION_SQL = f"""WITH {SILVER_CTES},
orders AS (SELECT sls_cust_id AS c, date_trunc('month', sls_order_dt) AS m FROM silver_sales
           WHERE sls_cust_id <> 0 AND sls_order_dt BETWEEN DATE '2000-01-02' AND DATE '2025-01-01'),
cohorts AS (SELECT c, min(m) AS f FROM orders GROUP BY c),
sizes AS (SELECT f, count(*) AS n FROM cohorts GROUP BY f)
SELECT CAST(f AS DATE) AS cohort_month, CAST(datediff('month', f, m) AS INT) AS months_since,
       count(DISTINCT c) AS customers, any_value(n) AS cohort_size,
       100.0 * count(DISTINCT c) / any_value(n) AS retention_pct
FROM orders JOIN cohorts USING (c) JOIN sizes USING (f) GROUP BY f, m"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details
              WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
alone AS (SELECT p, count(*) AS n FROM held GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM held) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.o = b.o AND a.p < b.p JOIN alone x ON a.p = x.p JOIN alone y ON b.p = y.p
GROUP BY a.p, b.p"""

RETURNS_SQL = f"""
WITH said AS (SELECT nte_ord_num AS o, nte_prd_key AS p, list_distinct(list(k)) AS kinds
         FROM (SELECT *, CASE upper(trim(nte_kind, ' ')) WHEN 'R' THEN 'return' WHEN 'C' THEN 'cancellation'
                         WHEN 'E' THEN 'error' END AS k FROM crm_sales_notes) WHERE k IS NOT NULL GROUP BY o, p)
SELECT sls_prd_key AS product_number,
       CAST(date_trunc('month', day) AS DATE) AS month,
       CASE WHEN len(kinds) = 1 THEN kinds[1] ELSE 'unclear' END AS kind, count(*) AS lines,
       CAST(sum(abs(sls_quantity)) AS BIGINT) AS units, CAST(sum(abs(sls_sales)) AS BIGINT) AS amount
FROM (SELECT *, {sql_date('sls_order_dt')} AS day FROM crm_sales_details WHERE sls_quantity < 0 OR sls_sales < 0)
LEFT JOIN said ON sls_ord_num = o AND sls_prd_key = p GROUP BY 1, 2, 3"""
