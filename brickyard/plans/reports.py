"""Business reports over the published star schema.

All reports take the fact and dimension DataFrames of one run.  Sums skip
NULLs and are NULL when every value is NULL; lines sent twice count twice.

Scale notes: the fact is always aggregated *before* it meets a dimension
(per product, customer or order), so joins see one row per key instead of one
per sales line; windows run only over already-aggregated, small tables
(months, categories, one product's years); top-k uses a distributed
take-ordered instead of a global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brickyard.functions.dates import month_index, month_start, parse_date_text
from brickyard.operators.profile import approx_distinct
from brickyard.operators.topk import top_ranked
from brickyard.plans.gold import WAREHOUSE_CTES

CUSTOMER_ATTRIBUTES = ("country", "marital_status", "gender")
PRODUCT_ATTRIBUTES = ("category", "subcategory", "product_line")

# Customer segments: minimum months between first and last order, and the
# spend above which a long-standing customer is a VIP.
SEGMENT_MIN_LIFESPAN_MONTHS = 12
SEGMENT_VIP_SPEND = 5000

# Product cost bands: (label, lower bound inclusive, upper bound inclusive).
COST_BANDS = (("Below 100", None, 99), ("100-500", 100, 499), ("500-1000", 500, 1000),
              ("Above 1000", 1001, None))


def _stack_attributes(df: DataFrame, attributes) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                        for a in attributes])
    return df.select(F.explode(stacked).alias("_a")).select("_a.attribute", "_a.value")


def explore_dimensions(dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Each attribute value of the dimensions with the number of rows carrying it."""
    stacked = _stack_attributes(dim_c, CUSTOMER_ATTRIBUTES) \
        .unionByName(_stack_attributes(dim_p, PRODUCT_ATTRIBUTES))
    return stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("rows"))


def date_range_summary(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """First and last order date, span in months, oldest and youngest birth date.

    Both inputs are projected to one shared shape and aggregated together, so
    the result is one aggregation with no join.
    """
    both = fact.select(F.col("order_date"), F.lit(None).cast("date").alias("birthdate")) \
        .unionByName(dim_c.select(F.lit(None).cast("date").alias("order_date"), "birthdate"))
    agg = both.agg(F.min("order_date").alias("first_order_date"),
                   F.max("order_date").alias("last_order_date"),
                   F.min("birthdate").alias("oldest_birthdate"),
                   F.max("birthdate").alias("youngest_birthdate"))
    span = (month_index("last_order_date") - month_index("first_order_date")).cast("int")
    return agg.select("first_order_date", "last_order_date", span.alias("order_span_months"),
                      "oldest_birthdate", "youngest_birthdate")


def sales_measures(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Key business measures in one row (one aggregation over the three tables)."""
    f = fact.select("sales_amount", "quantity", "price", "order_number", "customer_key",
                    F.lit(1).alias("_line"), F.lit(0).alias("_product"), F.lit(0).alias("_customer"))
    p = dim_p.select(F.lit(1).alias("_product"))
    c = dim_c.select(F.lit(1).alias("_customer"))
    rows = f.unionByName(p, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)
    return rows.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.avg(F.col("price").cast("double")).alias("average_price"),
        F.count_distinct("order_number").alias("total_orders"),
        F.coalesce(F.sum("_line"), F.lit(0)).cast("bigint").alias("total_lines"),
        F.coalesce(F.sum("_product"), F.lit(0)).cast("bigint").alias("total_products"),
        F.coalesce(F.sum("_customer"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.count_distinct("customer_key").alias("customers_with_orders"),
    )


def _per_order_and_customer(fact: DataFrame) -> DataFrame:
    """Fact pre-aggregated to one row per (customer_key, order_number)."""
    return fact.groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))


def _per_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))


def sales_by_country(fact: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Revenue, units, customers and orders per customer country (NULL is a group)."""
    orders = _per_order_and_customer(fact)
    c = dim_c.select(F.col("customer_key").alias("_ck"), "country")
    joined = orders.join(c, F.col("customer_key") == F.col("_ck"), "left")
    return joined.groupBy("country").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("order_number").alias("orders"))


def sales_by_category(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Revenue, units and products sold per (category, subcategory)."""
    per_product = _per_product(fact)
    p = dim_p.select(F.col("product_key").alias("_pk"), "category", "subcategory")
    joined = per_product.join(p, F.col("product_key") == F.col("_pk"), "left")
    return joined.groupBy("category", "subcategory").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("product_key").alias("products"))


def category_share(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage of all revenue, NULL when that is 0."""
    per_product = _per_product(fact)
    p = dim_p.select(F.col("product_key").alias("_pk"), "category")
    totals = per_product.join(p, F.col("product_key") == F.col("_pk"), "left") \
        .groupBy("category").agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return totals.select("category", "total_sales",
                         F.try_divide(F.lit(100.0) * F.col("total_sales"), grand).cast("double")
                         .alias("share_pct"))


def top_products(fact: DataFrame, dim_p: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products by revenue, ties included."""
    totals = fact.filter(F.col("product_key").isNotNull()).groupBy("product_key") \
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    ranked = top_ranked(totals, "total_sales", k)
    names = dim_p.select(F.col("product_key").alias("_pk"), "product_name")
    return ranked.join(names, F.col("product_key") == F.col("_pk"), "left") \
        .select("rank", "product_key", "product_name", "total_sales")


def top_customers(fact: DataFrame, dim_c: DataFrame, k: int = 10) -> DataFrame:
    """The k best customers by revenue, ties included, with their order counts."""
    totals = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.count_distinct("order_number").alias("orders"))
    ranked = top_ranked(totals, "total_sales", k)
    names = dim_c.select(F.col("customer_key").alias("_ck"), "customer_number", "first_name",
                         "last_name")
    return ranked.join(names, F.col("customer_key") == F.col("_ck"), "left") \
        .select("rank", "customer_key", "customer_number", "first_name", "last_name",
                "total_sales", "orders")


def _monthly(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull()) \
        .groupBy(month_start("order_date").alias("month")).agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("customer_key").alias("customers"))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Revenue, units and customers per order month, with the change from the month before.

    The window runs over the monthly aggregate (one row per month).
    """
    by_month = Window.orderBy("month")
    return _monthly(fact).select(
        "month", "total_sales", "total_quantity", "customers",
        (F.col("total_sales") - F.lag("total_sales").over(by_month)).alias("change_from_previous"))


def cumulative_sales(fact: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and three-month moving average."""
    by_month = Window.orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moving = by_month.rowsBetween(-2, Window.currentRow)
    return _monthly(fact).select(
        "month", "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(running).cast("bigint")
        .alias("running_total"),
        F.avg("total_sales").over(moving).cast("double").alias("moving_average"))


def product_yearly_performance(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Each product's yearly revenue against its average year and its previous year."""
    yearly = fact.filter(F.col("order_date").isNotNull() & F.col("product_key").isNotNull()) \
        .groupBy("product_key", F.year("order_date").alias("order_year")) \
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("current_sales"))
    per_product = Window.partitionBy("product_key")
    by_year = per_product.orderBy("order_year")
    scored = yearly.select(
        "product_key", "order_year", "current_sales",
        F.avg("current_sales").over(per_product).cast("double").alias("avg_sales"),
        F.lag("current_sales").over(by_year).alias("py_sales"))
    diff = F.col("current_sales") - F.col("avg_sales")
    names = dim_p.select(F.col("product_key").alias("_pk"), "product_name")
    return scored.join(names, F.col("product_key") == F.col("_pk"), "left").select(
        "product_key", "product_name", F.col("order_year").cast("int").alias("order_year"),
        "current_sales", "avg_sales", diff.alias("diff_avg"),
        F.when(diff > 0, "Above Avg").when(diff < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        F.when(F.col("current_sales") > F.col("py_sales"), "Increase")
         .when(F.col("current_sales") < F.col("py_sales"), "Decrease")
         .when(F.col("py_sales").isNotNull(), "No Change").alias("py_change"))


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per segment: VIP, Regular (long-standing) or New."""
    per_customer = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("spend"),
        F.coalesce(month_index(F.max("order_date")) - month_index(F.min("order_date")), F.lit(0))
        .alias("lifespan"))
    long_standing = F.col("lifespan") >= SEGMENT_MIN_LIFESPAN_MONTHS
    segment = (F.when(long_standing & (F.col("spend") > SEGMENT_VIP_SPEND), "VIP")
                .when(long_standing, "Regular").otherwise("New"))
    return per_customer.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("customers"))


def cost_band(c: str):
    cost = F.col(c)
    expr = F.when(cost.isNull(), "n/a")
    for label, low, high in COST_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (cost >= low)
        if high is not None:
            cond = cond & (cost <= high)
        expr = expr.when(cond, label)
    return expr


def product_cost_segments(dim_p: DataFrame) -> DataFrame:
    """Products of the dimension per cost band."""
    return dim_p.groupBy(cost_band("product_cost").alias("cost_range")) \
        .agg(F.count(F.lit(1)).alias("products"))


def whole_years(birth: str, as_of: dt.datetime):
    """Completed years from ``birth`` to the as_of date."""
    d = as_of.astimezone(dt.timezone.utc).date()
    b = F.col(birth)
    not_yet = (F.month(b) > d.month) | ((F.month(b) == d.month) & (F.dayofmonth(b) > d.day))
    return (F.lit(d.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def customer_report(fact: DataFrame, dim_c: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One summary row per customer-dimension row."""
    per_customer = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("_orders"),
        F.sum("sales_amount").alias("_sales"),
        F.sum("quantity").alias("_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")).withColumnRenamed("customer_key", "_ck")
    joined = dim_c.join(per_customer, F.col("customer_key") == F.col("_ck"), "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    sales = F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_key", "customer_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        whole_years("birthdate", as_of).alias("age"),
        orders.alias("total_orders"),
        sales.alias("total_sales"),
        F.coalesce(F.col("_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        "first_order_date", "last_order_date",
        F.when(orders == 0, F.lit(0.0)).otherwise(sales / orders).cast("double")
        .alias("avg_order_value"))


def product_report(fact: DataFrame, dim_p: DataFrame) -> DataFrame:
    """One summary row per product-dimension row.

    Orders and customers are counted from their distinct pairs with products, one after the
    other: counted together, every line would be copied for each of them.  Most pairs occur
    once, so lines are brought together before pairs are formed and not summed up beforehand.
    """
    lines = fact.filter(F.col("product_key").isNotNull())
    per_order = lines.drop("customer_key").repartition("product_key", "order_number").groupBy("product_key", "order_number").agg(
        F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_quantity"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    orders = per_order.groupBy(F.col("product_key").alias("_pk")).agg(
        F.count("order_number").alias("total_orders"),
        F.sum("_sales").alias("_sales"), F.sum("_quantity").alias("_quantity"),
        F.min("_first").alias("first_order_date"), F.max("_last").alias("last_order_date"))
    customers = (lines.select(F.col("product_key").alias("_cpk"), "customer_key")
                 .repartition("_cpk", "customer_key").distinct()
                 .groupBy("_cpk").agg(F.count("customer_key").alias("total_customers")))
    joined = (dim_p.join(orders, F.col("product_key") == F.col("_pk"), "left")
              .join(customers, F.col("product_key") == F.col("_cpk"), "left"))
    sales = F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint")
    quantity = F.coalesce(F.col("_quantity"), F.lit(0)).cast("bigint")
    return joined.select(
        "product_key", "product_number", "product_name", "category", "product_cost",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        sales.alias("total_sales"), quantity.alias("total_quantity"),
        "first_order_date", "last_order_date",
        F.when(quantity != 0, sales / quantity).cast("double").alias("avg_selling_price"))


def approx_monthly_customers(raw_sales: DataFrame) -> DataFrame:
    """Lines and estimated distinct customers per order month, from the raw lines.

    Each month's customers are counted with a mergeable HyperLogLog sketch, so
    a month with a third of all lines is combined from per-task sketches.
    """
    d = parse_date_text("sls_order_dt")
    return raw_sales.filter(d.isNotNull()).groupBy(month_start(d).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct(F.col("sls_cust_id")).cast("bigint").alias("approx_customers"))


# -- the reports in SQL (DuckDB dialect) over the raw tables, as an independent
# -- statement of each report; tests compare the reports with these.
_WITH_GOLD = f"WITH {WAREHOUSE_CTES}\n"
_SQL_AS_OF = dt.date(2025, 1, 1)

DIMENSION_MEMBERS_SQL = _WITH_GOLD + "\nUNION ALL\n".join(
    [f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, count(*) AS \"rows\" "
     f"FROM dim_customers GROUP BY {a}" for a in CUSTOMER_ATTRIBUTES]
    + [f"SELECT '{a}', CAST({a} AS VARCHAR), count(*) FROM dim_products GROUP BY {a}"
       for a in PRODUCT_ATTRIBUTES])

DATE_RANGE_SQL = _WITH_GOLD + """
SELECT f.first_order_date, f.last_order_date,
       CAST((year(f.last_order_date) * 12 + month(f.last_order_date))
            - (year(f.first_order_date) * 12 + month(f.first_order_date)) AS INTEGER)
         AS order_span_months,
       c.oldest_birthdate, c.youngest_birthdate
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date
      FROM fact_sales) f,
     (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate
      FROM dim_customers) c"""

KEY_MEASURES_SQL = _WITH_GOLD + """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(CAST(price AS DOUBLE)) AS average_price,
       count(DISTINCT order_number) AS total_orders,
       count(*) AS total_lines,
       (SELECT count(*) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       count(DISTINCT customer_key) AS customers_with_orders
FROM fact_sales"""

SALES_BY_COUNTRY_SQL = _WITH_GOLD + """
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_number) AS orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country"""

SALES_BY_CATEGORY_SQL = _WITH_GOLD + """
SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.product_key) AS products
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category, p.subcategory"""

CATEGORY_SHARE_SQL = _WITH_GOLD + """
SELECT category, total_sales, 100.0 * total_sales / sum(total_sales) OVER () AS share_pct
FROM (SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY p.category) t"""

TOP_PRODUCTS_SQL = _WITH_GOLD + """
SELECT r.rank, r.product_key, p.product_name, r.total_sales
FROM (SELECT product_key, total_sales,
             CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank
      FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
            WHERE product_key IS NOT NULL GROUP BY product_key) t
      WHERE total_sales IS NOT NULL) r
LEFT JOIN dim_products p ON r.product_key = p.product_key
WHERE r.rank <= 5"""

TOP_CUSTOMERS_SQL = _WITH_GOLD + """
SELECT r.rank, r.customer_key, c.customer_number, c.first_name, c.last_name, r.total_sales, r.orders
FROM (SELECT customer_key, total_sales, orders,
             CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS rank
      FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
                   count(DISTINCT order_number) AS orders
            FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) t
      WHERE total_sales IS NOT NULL) r
LEFT JOIN dim_customers c ON r.customer_key = c.customer_key
WHERE r.rank <= 10"""

_MONTHLY_SQL = """(SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS customers
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)"""

MONTHLY_TREND_SQL = _WITH_GOLD + f"""
SELECT month, total_sales, total_quantity, customers,
       total_sales - lag(total_sales) OVER (ORDER BY month) AS change_from_previous
FROM {_MONTHLY_SQL} m"""

CUMULATIVE_MONTHLY_SQL = _WITH_GOLD + f"""
SELECT month, total_sales,
       CAST(sum(coalesce(total_sales, 0)) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING
                                                 AND CURRENT ROW) AS BIGINT) AS running_total,
       avg(total_sales) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_average
FROM {_MONTHLY_SQL} m"""

PRODUCT_YEARS_SQL = _WITH_GOLD + """
SELECT y.product_key, p.product_name, y.order_year, y.current_sales, y.avg_sales,
       y.current_sales - y.avg_sales AS diff_avg,
       CASE WHEN y.current_sales - y.avg_sales > 0 THEN 'Above Avg'
            WHEN y.current_sales - y.avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       y.py_sales,
       CASE WHEN y.current_sales > y.py_sales THEN 'Increase'
            WHEN y.current_sales < y.py_sales THEN 'Decrease'
            WHEN y.py_sales IS NOT NULL THEN 'No Change' END AS py_change
FROM (SELECT product_key, order_year, current_sales,
             avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales,
             lag(current_sales) OVER (PARTITION BY product_key ORDER BY order_year) AS py_sales
      FROM (SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
                   CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS current_sales
            FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL
            GROUP BY 1, 2) t) y
LEFT JOIN dim_products p ON y.product_key = p.product_key"""

CUSTOMER_SEGMENTS_SQL = _WITH_GOLD + f"""
SELECT segment, count(*) AS customers FROM (
  SELECT CASE WHEN lifespan >= {SEGMENT_MIN_LIFESPAN_MONTHS} AND spend > {SEGMENT_VIP_SPEND} THEN 'VIP'
              WHEN lifespan >= {SEGMENT_MIN_LIFESPAN_MONTHS} THEN 'Regular' ELSE 'New' END AS segment
  FROM (SELECT customer_key, coalesce(sum(sales_amount), 0) AS spend,
               coalesce((year(max(order_date)) * 12 + month(max(order_date)))
                        - (year(min(order_date)) * 12 + month(min(order_date))), 0) AS lifespan
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) c) s
GROUP BY segment"""

COST_BAND_COUNTS_SQL = _WITH_GOLD + """
SELECT CASE WHEN product_cost IS NULL THEN 'n/a' WHEN product_cost <= 99 THEN 'Below 100'
            WHEN product_cost <= 499 THEN '100-500' WHEN product_cost <= 1000 THEN '500-1000'
            ELSE 'Above 1000' END AS cost_range,
       count(*) AS products
FROM dim_products GROUP BY 1"""

CUSTOMER_SUMMARY_SQL = _WITH_GOLD + f"""
SELECT c.customer_key, c.customer_number, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(year(DATE '{_SQL_AS_OF}') - year(c.birthdate)
            - CASE WHEN month(c.birthdate) > {_SQL_AS_OF.month}
                     OR (month(c.birthdate) = {_SQL_AS_OF.month} AND day(c.birthdate) > {_SQL_AS_OF.day})
                   THEN 1 ELSE 0 END AS INTEGER) AS age,
       coalesce(f.total_orders, 0) AS total_orders,
       CAST(coalesce(f.total_sales, 0) AS BIGINT) AS total_sales,
       CAST(coalesce(f.total_quantity, 0) AS BIGINT) AS total_quantity,
       f.first_order_date, f.last_order_date,
       CASE WHEN coalesce(f.total_orders, 0) = 0 THEN 0.0
            ELSE coalesce(f.total_sales, 0) / f.total_orders END AS avg_order_value
FROM dim_customers c LEFT JOIN (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders,
         sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) f
ON c.customer_key = f.customer_key"""

PRODUCT_SUMMARY_SQL = _WITH_GOLD + """
SELECT p.product_key, p.product_number, p.product_name, p.category, p.product_cost,
       coalesce(f.total_orders, 0) AS total_orders,
       coalesce(f.total_customers, 0) AS total_customers,
       CAST(coalesce(f.total_sales, 0) AS BIGINT) AS total_sales,
       CAST(coalesce(f.total_quantity, 0) AS BIGINT) AS total_quantity,
       f.first_order_date, f.last_order_date,
       CASE WHEN coalesce(f.total_quantity, 0) <> 0
            THEN coalesce(f.total_sales, 0) / f.total_quantity END AS avg_selling_price
FROM dim_products p LEFT JOIN (
  SELECT product_key, count(DISTINCT order_number) AS total_orders,
         count(DISTINCT customer_key) AS total_customers,
         sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY product_key) f
ON p.product_key = f.product_key"""


def order_fulfilment(fact: DataFrame) -> DataFrame:
    """Shipping performance per order month.

    Per month of order date (NULL order dates left out): lines; shipped_lines
    (lines with a ship date); avg_days_to_ship (ship date minus order date)
    and avg_days_ship_to_due (due date minus ship date) over lines with both
    dates; late_lines, shipped after their due date.
    """
    to_ship = F.datediff(F.col("shipping_date"), F.col("order_date"))
    ship_to_due = F.datediff(F.col("due_date"), F.col("shipping_date"))
    return fact.filter(F.col("order_date").isNotNull()) \
        .groupBy(month_start("order_date").alias("month")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("shipping_date").alias("shipped_lines"),
            F.avg(to_ship.cast("double")).alias("avg_days_to_ship"),
            F.avg(ship_to_due.cast("double")).alias("avg_days_ship_to_due"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"))


ORDER_FULFILMENT_SQL = _WITH_GOLD + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(shipping_date) AS shipped_lines,
       avg(CAST(shipping_date - order_date AS DOUBLE)) AS avg_days_to_ship,
       avg(CAST(due_date - shipping_date AS DOUBLE)) AS avg_days_ship_to_due,
       count(*) FILTER (WHERE shipping_date > due_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"""
