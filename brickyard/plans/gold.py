"""Gold layer: the customer and product dimensions and the sales fact.

Joins are plain left equi-joins: unmatched rows keep NULLs and repeated lookup
rows multiply, exactly as published; the checks in :mod:`brickyard.plans.checks`
report such fan-out instead of silently removing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.codes import prefer_source
from brickyard.functions.keys import join_key
from brickyard.operators.dedup import drop_invalid_keys
from brickyard.operators.joins import find_hot_keys, salted_left_join
from brickyard.operators.sequence import next_in_order
from brickyard.operators.surrogate import assign_surrogate_key
from brickyard.operators.versions import current_versions
from brickyard.plans.silver import SILVER_CTES, customer_columns


def enrich_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Cleaned customers with every demographics and location row of their number.

    Matching ignores letter case; no match leaves that side NULL.  A customer
    number repeated very many times in an ERP feed (a hot key on the lookup
    side) is salted so that its rows are joined by many tasks.
    """
    d = demo.select(join_key("cid").alias("_demo_key"), F.col("bdate").alias("_bdate"),
                    F.col("gen").alias("_gen"))
    lc = loc.select(join_key("cid").alias("_loc_key"), F.col("cntry").alias("_cntry"))
    keyed = cust.withColumn("_cust_key", join_key("cst_key"))
    with_demo = salted_left_join(keyed, d, "_cust_key", "_demo_key",
                                 find_hot_keys(d, "_demo_key"), hot_side="right")
    enriched = salted_left_join(with_demo, lc, "_cust_key", "_loc_key",
                                find_hot_keys(lc, "_loc_key"), hot_side="right")
    return enriched.drop("_cust_key")


def dim_customers(cust: DataFrame, demo: DataFrame, loc: DataFrame,
                  checkpoint_root: str | None = None) -> DataFrame:
    """Customer dimension with a dense ``customer_key`` in customer-id order."""
    enriched = enrich_customers(cust, demo, loc).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_gen").alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return assign_surrogate_key(enriched, ["customer_id"], "customer_key",
                                checkpoint_root=checkpoint_root)


def enrich_products(prod: DataFrame, cat: DataFrame) -> DataFrame:
    """Product versions with every category row of their category id (exact match)."""
    c = cat.select(F.col("id").alias("_cat_id"), F.col("cat").alias("_cat"),
                   F.col("subcat").alias("_subcat"), F.col("maintenance").alias("_maintenance"))
    return prod.join(c, F.col("cat_id") == F.col("_cat_id"), "left")


def dim_products(prod: DataFrame, cat: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """Product dimension over current versions, keyed by (start date, product number)."""
    current = current_versions(prod, "prd_end_dt")
    enriched = enrich_products(current, cat).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("_cat").alias("category"),
        F.col("_subcat").alias("subcategory"),
        F.col("_maintenance").alias("maintenance"),
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return assign_surrogate_key(enriched, ["start_date", "product_number"], "product_key",
                                checkpoint_root=checkpoint_root)


def fact_sales(sales: DataFrame, dim_p: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Sales lines with product and customer surrogate keys in place of natural keys.

    Spark picks the join from the sizes it measures.  Keys that hold a large share of the lines
    are spread over tasks in proportion to it; they are sampled from the sales lines
    themselves, never from an intermediate join.
    """
    joined = sales
    for dim, line_key, natural, surrogate in ((dim_p, "sls_prd_key", "product_number", "product_key"),
                                              (dim_c, "sls_cust_id", "customer_id", "customer_key")):
        lookup = dim.select(F.col(natural).alias("_nk"), surrogate)
        joined = salted_left_join(joined, lookup, line_key, "_nk", find_hot_keys(sales, line_key)).drop("_nk")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("product_key"),
        F.col("customer_key"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def sales_star(fact: DataFrame, dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    """Every fact row with its customer and product attributes (keys are unique)."""
    c = dim_c.select(F.col("customer_key").alias("_ck"), "customer_number", "country", "gender")
    p = dim_p.select(F.col("product_key").alias("_pk"), "product_number", "product_name",
                     "category", "subcategory")
    return (fact.join(c, F.col("customer_key") == F.col("_ck"), "left")
                .join(p, F.col("product_key") == F.col("_pk"), "left")
                .select("order_number", "order_date", "sales_amount", "quantity", "price",
                        "customer_number", "country", "gender", "product_number",
                        "product_name", "category", "subcategory"))


def customer_history(raw_cust: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """Every distinct CRM record of a valid customer id as a dated version.

    The cleaned customer table keeps only the newest record per id; this keeps
    them all, cleaned by the same rules.  ``valid_from`` is the record's
    creation date and ``valid_to`` the day before the id's next record (order:
    creation date with NULL first, then the other columns), NULL for the last
    record, which is the one the cleaned table keeps (``is_current``).  A
    record sent twice is one version.  The next record is found with range
    partitions, so an id with very many records is not sorted by one task.
    """
    versions = drop_invalid_keys(raw_cust, "cst_id").distinct()
    order = ["cst_create_date", "cst_key", "cst_firstname", "cst_lastname",
             "cst_marital_status", "cst_gndr"]
    nxt = next_in_order(versions, "cst_id", order, "cst_create_date", "_next_created",
                        checkpoint_root=checkpoint_root, has_next="_has_next")
    return nxt.select(*customer_columns(),
                      F.col("cst_create_date").alias("valid_from"),
                      F.date_sub(F.col("_next_created"), 1).alias("valid_to"),
                      (~F.col("_has_next")).alias("is_current"))


# -- the star schema in SQL (DuckDB dialect) over the raw tables, as an
# -- independent statement of what the gold tables hold.
def _keyed(table: str, key: str, order: list[str], columns: list[str]) -> str:
    rest = [c for c in columns if c not in order]
    by = ", ".join(f"{c} NULLS FIRST" for c in order + rest)
    return f"SELECT CAST(row_number() OVER (ORDER BY {by}) AS BIGINT) AS {key}, * FROM {table}"


_CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                     "marital_status", "gender", "birthdate", "create_date"]
_PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                    "subcategory", "maintenance", "product_cost", "product_line", "start_date"]

ENRICHED_CUSTOMERS_SQL = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
       c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(c.cst_key) = upper(d.cid)
LEFT JOIN silver_locations l ON upper(c.cst_key) = upper(l.cid)
"""

ENRICHED_PRODUCTS_SQL = """
SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
       p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM silver_products p LEFT JOIN silver_categories k ON p.cat_id = k.id
WHERE p.prd_end_dt IS NULL
"""

FACT_SALES_SELECT_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""

# Cleaned tables, both dimensions and the fact as common table expressions.
WAREHOUSE_CTES = ",\n".join([
    SILVER_CTES,
    f"enriched_customers AS ({ENRICHED_CUSTOMERS_SQL})",
    "dim_customers AS (" + _keyed("enriched_customers", "customer_key", ["customer_id"],
                                  _CUSTOMER_COLUMNS) + ")",
    f"enriched_products AS ({ENRICHED_PRODUCTS_SQL})",
    "dim_products AS (" + _keyed("enriched_products", "product_key",
                                 ["start_date", "product_number"], _PRODUCT_COLUMNS) + ")",
    f"fact_sales AS ({FACT_SALES_SELECT_SQL})",
])

DIM_CUSTOMERS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {WAREHOUSE_CTES}\nSELECT * FROM fact_sales"

SALES_STAR_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price,
       c.customer_number, c.country, c.gender,
       p.product_number, p.product_name, p.category, p.subcategory
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

CUSTOMER_HISTORY_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       cst_create_date AS valid_from,
       CAST(next_created - 1 AS DATE) AS valid_to,
       NOT has_next AS is_current
FROM (SELECT *,
             lead(cst_create_date) OVER w AS next_created,
             lead(TRUE, 1, FALSE) OVER w AS has_next
      FROM (SELECT DISTINCT * FROM crm_cust_info WHERE cst_id <> 0) records
      WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST, cst_key NULLS FIRST,
                   cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                   cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST)) versions
"""
