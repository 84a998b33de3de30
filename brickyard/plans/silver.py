"""Cleaned (silver) layer: one transformation per raw table.

Each function takes the raw DataFrame and the run's settings and returns the
cleaned DataFrame in its declared column order, ending with the run's load
time.  Only customers (latest record per id) and products (validity ranges)
shuffle; the other four are single projections that stay inside one
whole-stage-codegen span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions import amounts, codes, dates, keys, text
from brickyard.operators.dedup import drop_invalid_keys, keep_latest
from brickyard.operators.versions import derive_validity


def load_time_col(load_time: dt.datetime) -> Column:
    """The run's load time as a timestamp literal (the same on every row)."""
    return F.lit(load_time).cast("timestamp").alias("dwh_create_date")


def silver_customers(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """One current record per valid customer id, names trimmed and codes decoded.

    Ids 0 and NULL are dropped.  The newest ``cst_create_date`` wins (NULL
    ranks below every date); ties are broken by the other columns so reruns
    keep the same record.
    """
    latest = keep_latest(drop_invalid_keys(raw, "cst_id"), "cst_id", "cst_create_date")
    return latest.select(*customer_columns(), load_time_col(load_time))


def customer_columns() -> list[Column]:
    """Cleaned customer columns (without load time), computed from raw columns."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        text.trim_spaces("cst_firstname").alias("cst_firstname"),
        text.trim_spaces("cst_lastname").alias("cst_lastname"),
        codes.marital_status("cst_marital_status").alias("cst_marital_status"),
        codes.crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def silver_products(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Every product version with its key split, cost defaulted, line decoded and
    end date rebuilt from the next version's start (versions share the raw key)."""
    versions = derive_validity(raw, key="prd_key", start="prd_start_dt", end="prd_end_dt",
                               tiebreak=["prd_id", "prd_nm", "prd_cost", "prd_line"])
    return versions.select(
        "prd_id",
        keys.category_id("prd_key").alias("cat_id"),
        keys.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        keys.fill_default("prd_cost", 0).cast("bigint").alias("prd_cost"),
        codes.product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        load_time_col(load_time),
    )


def silver_sales(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Every sales line with typed dates and repaired amount and price.

    Amount and price are both computed from the raw columns in this one
    projection; no shuffle.
    """
    return raw.select(*clean_sales_columns(), load_time_col(load_time))


def clean_sales_columns() -> list[Column]:
    """The cleaned sales columns (without load time), computed from raw columns."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id"),
        dates.parse_date_text("sls_order_dt").alias("sls_order_dt"),
        dates.parse_date_text("sls_ship_dt").alias("sls_ship_dt"),
        dates.parse_date_text("sls_due_dt").alias("sls_due_dt"),
        amounts.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def clean_demographics_columns(as_of: dt.datetime) -> list[Column]:
    return [
        keys.strip_prefix("cid").alias("cid"),
        dates.null_future_dates("bdate", as_of).alias("bdate"),
        codes.erp_gender("gen").alias("gen"),
    ]


def silver_demographics(raw: DataFrame, as_of: dt.datetime, load_time: dt.datetime) -> DataFrame:
    """Customer number without its NAS prefix, future birth dates removed, gender decoded."""
    return raw.select(*clean_demographics_columns(as_of), load_time_col(load_time))


def clean_location_columns() -> list[Column]:
    return [keys.strip_separator("cid").alias("cid"), codes.country("cntry").alias("cntry")]


def silver_locations(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Customer number without hyphens and country names normalised."""
    return raw.select(*clean_location_columns(), load_time_col(load_time))


def silver_categories(raw: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Line breaks removed from the maintenance flag; nothing else changes."""
    return raw.select("id", "cat", "subcat",
                      text.strip_line_breaks("maintenance").alias("maintenance"),
                      load_time_col(load_time))


def build_silver(name: str, raw: DataFrame, as_of: dt.datetime, load_time: dt.datetime) -> DataFrame:
    """Cleaned form of raw table ``name``."""
    if name == "crm_cust_info":
        return silver_customers(raw, load_time)
    if name == "crm_prd_info":
        return silver_products(raw, load_time)
    if name == "crm_sales_details":
        return silver_sales(raw, load_time)
    if name == "erp_cust_az12":
        return silver_demographics(raw, as_of, load_time)
    if name == "erp_loc_a101":
        return silver_locations(raw, load_time)
    if name == "erp_px_cat_g1v2":
        return silver_categories(raw, load_time)
    raise KeyError(name)


# -- the same rules in SQL (DuckDB dialect), as an independent statement of what
# -- each cleaned table holds; tests compare the jobs above with these.
SQL_AS_OF_DATE = "DATE '2025-01-01'"


def sql_date(text: str) -> str:
    """SQL for the strict date-text rule."""
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) "
            f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END")


def sql_no_breaks(text: str) -> str:
    return f"replace(replace({text}, chr(13), ''), chr(10), '')"


def sql_erp_gender(text: str) -> str:
    return (f"CASE upper(trim({sql_no_breaks(text)}, ' ')) WHEN 'M' THEN 'Male' "
            "WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female' "
            "ELSE 'n/a' END")


def sql_country(text: str) -> str:
    c = f"trim({sql_no_breaks(text)}, ' ')"
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'n/a' "
            f"WHEN upper({c}) IN ('US', 'USA') THEN 'United States' "
            f"WHEN upper({c}) = 'DE' THEN 'Germany' ELSE {c} END")


def sql_round_div(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero to ``places``, exact (integer arithmetic)."""
    scale = 10 ** places
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    units = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CAST({units} AS DECIMAL(38,0)) / {scale})"


def sql_repaired_amount(a: str = "sls_sales", q: str = "sls_quantity", p: str = "sls_price") -> str:
    cents = f"(CAST({q} AS HUGEINT) * CAST(abs({p}) * 100 AS HUGEINT))"
    whole = f"CAST(sign({cents}) * ((abs({cents}) + 50) // 100) AS BIGINT)"
    return (f"CASE WHEN {a} > 0 THEN {a} WHEN {p} IS NOT NULL AND {p} <> 0 THEN {whole} "
            f"WHEN {q} IS NOT NULL AND {q} <> 0 THEN {a} END")


def sql_repaired_price(a: str = "sls_sales", q: str = "sls_quantity", p: str = "sls_price") -> str:
    return (f"CAST(CASE WHEN {p} IS NOT NULL AND {p} <> 0 THEN abs({p}) "
            f"WHEN {q} = 0 THEN 0 ELSE {sql_round_div(a, q, 2)} END AS DECIMAL(10,2))")


CLEANED_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
             cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
             cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
      FROM crm_cust_info WHERE cst_id <> 0) ranked
WHERE rn = 1
"""

CLEANED_PRODUCTS_SQL = """
SELECT prd_id, replace(substr(raw_key, 1, 5), '-', '_') AS cat_id, substr(raw_key, 7) AS prd_key,
       prd_nm, coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt, CAST(next_start - 1 AS DATE) AS prd_end_dt
FROM (SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
             lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST,
                 prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                 prd_line NULLS FIRST) AS next_start
      FROM crm_prd_info) versions
"""

CLEANED_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {sql_date('sls_order_dt')} AS sls_order_dt,
       {sql_date('sls_ship_dt')} AS sls_ship_dt,
       {sql_date('sls_due_dt')} AS sls_due_dt,
       {sql_repaired_amount()} AS sls_sales,
       sls_quantity,
       {sql_repaired_price()} AS sls_price
FROM crm_sales_details
"""

CLEANED_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > {SQL_AS_OF_DATE} THEN NULL ELSE bdate END AS bdate,
       {sql_erp_gender('gen')} AS gen
FROM erp_cust_az12
"""

CLEANED_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid, {sql_country('cntry')} AS cntry
FROM erp_loc_a101
"""

CLEANED_CATEGORIES_SQL = f"""
SELECT id, cat, subcat, {sql_no_breaks('maintenance')} AS maintenance
FROM erp_px_cat_g1v2
"""

# The cleaned tables as common table expressions, named as the cleaning jobs.
SILVER_CTES = ",\n".join(f"{name} AS ({sql})" for name, sql in (
    ("silver_customers", CLEANED_CUSTOMERS_SQL),
    ("silver_products", CLEANED_PRODUCTS_SQL),
    ("silver_sales", CLEANED_SALES_SQL),
    ("silver_demographics", CLEANED_DEMOGRAPHICS_SQL),
    ("silver_locations", CLEANED_LOCATIONS_SQL),
    ("silver_categories", CLEANED_CATEGORIES_SQL),
))

# Cleaned-table name of each raw table, and the row count of each cleaned table.
SILVER_CTE_OF = {
    "crm_cust_info": "silver_customers", "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales", "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations", "erp_px_cat_g1v2": "silver_categories",
}

SILVER_ROW_COUNTS_SQL = f"WITH {SILVER_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, count(*) AS \"rows\" FROM {cte}"
    for raw, cte in SILVER_CTE_OF.items())
