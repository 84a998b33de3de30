"""Units that each product will sell in the next months, for stock planning.

Most products sell a few units in some months and none in others, with a rare large order
between.  The median of a product's recent months is closest to what such a month brings;
the mean is drawn up by the large orders.  It is the same for each of the months ahead, since
neither season nor trend shows in single products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.dates import month_index, month_start
from brickyard.plans.silver import SILVER_CTES

HISTORY_MONTHS = 36
MONTHS_AHEAD = 3


def demand_forecast(sales: DataFrame, first_month: dt.date, history: int = HISTORY_MONTHS,
                    ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Expected units per product and month, from cleaned lines dated before ``first_month``.

    The median is taken over the last ``history`` months or, for a newer product, over those since
    its first sale; months without a line count as 0.  Lines are summed per product and month
    before a product's months, at most ``history``, come together.
    """
    known = sales.filter(F.col("sls_prd_key").isNotNull() & (F.col("sls_order_dt") < F.lit(first_month)))
    back = month_index(F.lit(first_month)) - month_index("month")
    monthly = (known.groupBy(F.col("sls_prd_key").alias("product_number"), month_start("sls_order_dt").alias("month"))
               .agg(F.coalesce(F.sum("sls_quantity"), F.lit(0)).alias("units")).withColumn("back", back))
    recent = (monthly.groupBy("product_number")
              .agg(F.least(F.max("back"), F.lit(history)).alias("n"),
                   F.collect_list(F.when(F.col("back") <= history, F.col("units"))).alias("sold")))
    months = F.sort_array(F.concat("sold", F.array_repeat(F.lit(0).cast("bigint"), F.col("n") - F.size("sold"))))
    ranked = recent.withColumn("months", months)
    low, high = (F.get("months", F.floor((F.col("n") - i) / 2).cast("int")) for i in (1, 0))
    return ranked.select(
        "product_number",
        F.explode(F.array(*[F.add_months(F.lit(first_month), i) for i in range(ahead)])).alias("month"),
        F.greatest(F.lit(0.0), (low + high) / F.lit(2.0)).alias("forecast_units"))


# -- the same forecast in SQL (DuckDB dialect), for tests ------------------------
def forecast_sql(first_month: dt.date) -> str:
    start = f"DATE '{first_month}'"
    return f"""WITH {SILVER_CTES},
monthly AS (SELECT sls_prd_key AS p, date_trunc('month', sls_order_dt) AS m, coalesce(sum(sls_quantity), 0) AS u
            FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_order_dt < {start} GROUP BY ALL),
spans AS (SELECT p, greatest(min(m), {start} - INTERVAL {HISTORY_MONTHS} MONTH) AS since FROM monthly GROUP BY p),
filled AS (SELECT p, unnest(generate_series(since, {start} - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m FROM spans),
medians AS (SELECT p, greatest(0, median(coalesce(u, 0))) AS f FROM filled LEFT JOIN monthly USING (p, m) GROUP BY p)
SELECT p AS product_number, CAST({start} + INTERVAL (i) MONTH AS DATE) AS month, CAST(f AS DOUBLE) AS forecast_units
FROM medians, range({MONTHS_AHEAD}) AS ahead(i)"""
