"""Sales lines at the product version that was valid when they were ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.dates import month_start
from brickyard.operators.asof import asof_join
from brickyard.plans.silver import SILVER_CTES


def lines_at_version(sales: DataFrame, products: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """Cleaned sales lines with ``version_id``, ``version_start``, ``unit_cost`` and ``margin``.

    A line's version is the cleaned product row of its number, in any category, with the
    latest start date that is not after the order date.  A later version therefore
    never changes the cost of earlier orders.
    """
    found = asof_join(sales, products, ("sls_prd_key", "sls_order_dt"), ("prd_key", "prd_start_dt"),
                      {"version_id": "prd_id", "version_start": "prd_start_dt", "unit_cost": "prd_cost"},
                      rank=("prd_id", "prd_cost"), checkpoint_root=checkpoint_root)
    return found.withColumn("margin", F.col("sls_sales") - F.col("sls_quantity") * F.col("unit_cost"))


def sales_at_product_version(sales: DataFrame, products: DataFrame,
                             checkpoint_root: str | None = None) -> DataFrame:
    """Each sales line with its product version's cost and the line's margin."""
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales")
    return lines_at_version(lines, products, checkpoint_root)


def product_price_history(sales: DataFrame, products: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """Unit price per product number and order month against the cost valid at each order.

    Lines without a product number or an order date are left out.  ``avg_cost`` is the mean cost of
    the versions that the month's lines were ordered at, ``avg_margin`` the mean of price minus cost.
    """
    lines = lines_at_version(sales.filter(F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull())
                             .select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", "sls_price"),
                             products, checkpoint_root)
    price = F.col("sls_price").cast("double")
    return (lines.groupBy(F.col("sls_prd_key").alias("product_number"), month_start("sls_order_dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(price).alias("avg_price"), F.min("sls_price").alias("min_price"),
                 F.max("sls_price").alias("max_price"), F.avg("unit_cost").alias("avg_cost"),
                 F.avg(price - F.col("unit_cost")).alias("avg_margin")))


# -- the same results in SQL (DuckDB dialect), for tests -------------------------
_VERSIONED = f"""WITH {SILVER_CTES},
versions AS (
  SELECT prd_key, prd_start_dt, prd_id, prd_cost FROM silver_products WHERE prd_start_dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY prd_key, prd_start_dt
                             ORDER BY prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST) = 1)
"""

SALES_AT_VERSION_SQL = _VERSIONED + """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id AS version_id,
       prd_start_dt AS version_start, prd_cost AS unit_cost, sls_sales - sls_quantity * prd_cost AS margin
FROM silver_sales ASOF LEFT JOIN versions ON sls_prd_key = prd_key AND sls_order_dt >= prd_start_dt"""

PRICE_HISTORY_SQL = _VERSIONED + """
SELECT sls_prd_key AS product_number, CAST(date_trunc('month', sls_order_dt) AS DATE) AS month,
       count(*) AS lines, avg(CAST(sls_price AS DOUBLE)) AS avg_price, min(sls_price) AS min_price,
       max(sls_price) AS max_price, avg(prd_cost) AS avg_cost,
       avg(CAST(sls_price AS DOUBLE) - prd_cost) AS avg_margin
FROM silver_sales ASOF LEFT JOIN versions ON sls_prd_key = prd_key AND sls_order_dt >= prd_start_dt
WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY ALL"""
