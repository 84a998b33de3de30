"""Data-quality checks of the warehouse tables.

Every check takes DataFrames (raw, cleaned or gold) and returns the offending
rows or a profile; an empty result is a pass.  Row-level sales and product
checks are defined once as predicates (``*_PREDICATES``) so that the scorecard
evaluates all of them in one scan per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions import amounts, codes, dates, keys, text
from brickyard.operators import quality
from brickyard.operators.dedup import drop_invalid_keys, latest_per_key
from brickyard.operators.joins import anti_join, find_hot_keys
from brickyard.operators.sequence import next_in_order
from brickyard.plans import gold, silver

# Earliest plausible order date; earlier order dates are reported.
EARLIEST_ORDER_DATE = dt.date(2000, 1, 2)

# Columns whose outer spaces are reported, per raw table.
UNTRIMMED_COLUMNS = {
    "crm_cust_info": ("cst_key", "cst_firstname", "cst_lastname"),
    "crm_prd_info": ("prd_nm", "prd_line"),
    "erp_px_cat_g1v2": ("cat", "subcat", "maintenance"),
}

# Coded text columns profiled by value, per raw table.
CODED_COLUMNS = {
    "crm_cust_info": ("cst_marital_status", "cst_gndr"),
    "crm_prd_info": ("prd_line",),
    "erp_cust_az12": ("gen",),
    "erp_loc_a101": ("cntry",),
    "erp_px_cat_g1v2": ("maintenance",),
}

# Columns checked for NULLs: (layer, table, column).
NULL_CHECKED_COLUMNS = (
    ("bronze", "crm_prd_info", "prd_cost"),
    ("silver", "crm_prd_info", "prd_cost"),
    ("bronze", "crm_sales_details", "sls_cust_id"),
    ("silver", "crm_cust_info", "cst_id"),
)


# -- predicates on raw sales lines ----------------------------------------------
def _order() -> Column:
    return dates.parse_date_text("sls_order_dt")


def _ship() -> Column:
    return dates.parse_date_text("sls_ship_dt")


def _due() -> Column:
    return dates.parse_date_text("sls_due_dt")


def date_bounds_failed(as_of: dt.datetime, low: dt.date = EARLIEST_ORDER_DATE) -> Column:
    d = _order()
    return d.isNull() | (d < F.lit(low)) | (d > dates.as_of_date(as_of))


def zero_dates_failed() -> Column:
    return _ship().isNull() | _due().isNull()


def order_date_first_failed() -> Column:
    return quality.later_than(_order(), _ship()) | quality.later_than(_order(), _due())


def date_chain_failed() -> Column:
    return quality.later_than(_order(), _ship()) | quality.later_than(_ship(), _due())


def repair_needed() -> Column:
    return (quality.not_positive("sls_sales") | quality.not_positive("sls_quantity")
            | quality.not_positive("sls_price"))


def raw_sales_predicates(as_of: dt.datetime) -> dict[str, Column]:
    return {
        "dq_date_bounds": date_bounds_failed(as_of),
        "dq_zero_dates": zero_dates_failed(),
        "dq_order_date_first": order_date_first_failed(),
        "dq_date_chain": date_chain_failed(),
        "dq_repair_preview": repair_needed(),
    }


def amount_identity_failed() -> Column:
    return amounts.amount_mismatch("sls_sales", "sls_quantity", "sls_price")


def validity_range_failed() -> Column:
    return F.coalesce(F.col("prd_end_dt") < F.col("prd_start_dt"), F.lit(False))


def with_next_start(raw_prd: DataFrame) -> DataFrame:
    """Add ``next_start_dt``: the start of the following row of the same raw key
    in version-id order (identical repeated rows are adjacent)."""
    order = ["prd_id", "prd_start_dt", "prd_end_dt", "prd_nm", "prd_cost", "prd_line"]
    return next_in_order(raw_prd, "prd_key", order, "prd_start_dt", "next_start_dt")


def version_sequence_failed() -> Column:
    return quality.later_than(F.col("prd_start_dt"), F.col("next_start_dt"))


# -- raw-layer checks -----------------------------------------------------------
def dq_duplicate_keys(df: DataFrame, key: str = "cst_id") -> DataFrame:
    return quality.duplicate_keys(df, key)


def dq_primary_key(df: DataFrame, key: str = "prd_id") -> DataFrame:
    return quality.primary_key_violations(df, key)


def dq_key_records(df: DataFrame, key: str = "cst_id") -> DataFrame:
    return quality.key_records(df, key)


def dq_untrimmed(raw: dict[str, DataFrame]) -> DataFrame:
    parts = [quality.untrimmed_values(raw[t], t, cols) for t, cols in UNTRIMMED_COLUMNS.items()]
    return _union(parts)


def dq_domain_profile(raw: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.domain_profile(raw[t], t, cols) for t, cols in CODED_COLUMNS.items()])


def dq_null_values(tables: dict[tuple[str, str], DataFrame],
                   checked=NULL_CHECKED_COLUMNS) -> DataFrame:
    """One row per listed (layer, table, column) holding a NULL; one scan per table."""
    grouped: dict[tuple[str, str], list[str]] = {}
    for layer, table, column in checked:
        grouped.setdefault((layer, table), []).append(column)
    parts = [quality.columns_with_nulls(tables[lt], cols)
             .select(F.lit(lt[0]).alias("layer"), F.lit(lt[1]).alias("table_name"), "column_name")
             for lt, cols in grouped.items()]
    return _union(parts)


def dq_accepted_values(raw_cat: DataFrame) -> DataFrame:
    m = text.strip_line_breaks("maintenance")
    allowed = [v.upper() for v in codes.MAINTENANCE_FLAGS]
    return (raw_cat.select("id", m.alias("maintenance"))
                   .filter(F.col("maintenance").isNotNull()
                           & ~F.upper(F.col("maintenance")).isin(allowed)))


def dq_leftover_codes(raw_loc: DataFrame) -> DataFrame:
    aliases = [k.upper() for k in codes.COUNTRY_ALIASES]
    cleaned = raw_loc.select(*silver.clean_location_columns())
    return cleaned.filter(F.upper("cntry").isin(aliases) | (F.col("cntry") == F.lit("")))


def dq_mapping_audit(raw_demo: DataFrame, raw_loc: DataFrame) -> DataFrame:
    """Distinct raw gender and country texts beside their cleaned values.

    Values are made distinct before the rules run, so each rule is evaluated
    once per distinct text.
    """
    g = raw_demo.select(F.col("gen").alias("raw_value")).distinct() \
        .select(F.lit("gen").alias("column_name"), "raw_value",
                codes.erp_gender("raw_value").alias("clean_value"))
    c = raw_loc.select(F.col("cntry").alias("raw_value")).distinct() \
        .select(F.lit("cntry").alias("column_name"), "raw_value",
                codes.country("raw_value").alias("clean_value"))
    return g.unionByName(c)


def latest_customer_dates(raw_cust: DataFrame) -> DataFrame:
    return latest_per_key(drop_invalid_keys(raw_cust, "cst_id"), "cst_id", "cst_create_date")


def dq_future_dates(raw_demo: DataFrame, as_of: dt.datetime) -> DataFrame:
    cleaned = raw_demo.select(*silver.clean_demographics_columns(as_of))
    return cleaned.filter(F.col("bdate") > dates.as_of_date(as_of))


def dq_unmatched_keys(raw_loc: DataFrame, raw_cust: DataFrame) -> DataFrame:
    """Location ids that, without hyphens, match no customer number (ignoring case).

    NULL customer numbers are dropped first so they cannot hide unmatched ids.
    """
    loc = raw_loc.select("cid", keys.strip_separator("cid").alias("cid_new"),
                         keys.join_key(keys.strip_separator("cid")).alias("_k"))
    cust = raw_cust.filter(F.col("cst_key").isNotNull()) \
                   .select(keys.join_key("cst_key").alias("_ck"))
    return anti_join(loc.filter(F.col("_k").isNotNull()), cust, "_k", "_ck").select("cid", "cid_new")


def dq_validity_range(raw_prd: DataFrame) -> DataFrame:
    return raw_prd.filter(validity_range_failed()) \
                  .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def dq_version_sequence(raw_prd: DataFrame) -> DataFrame:
    return with_next_start(raw_prd).filter(version_sequence_failed()) \
        .select("prd_id", "prd_key", "prd_start_dt", "next_start_dt")


def dq_date_bounds(raw_sales: DataFrame, as_of: dt.datetime,
                   low: dt.date = EARLIEST_ORDER_DATE) -> DataFrame:
    return raw_sales.filter(date_bounds_failed(as_of, low)) \
        .select("sls_ord_num", "sls_prd_key", "sls_order_dt", _order().alias("order_date"))


def dq_zero_dates(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.filter(zero_dates_failed()) \
        .select("sls_ord_num", "sls_prd_key", "sls_ship_dt", "sls_due_dt")


def _date_triplet(df: DataFrame) -> DataFrame:
    return df.select("sls_ord_num", "sls_prd_key", _order().alias("order_date"),
                     _ship().alias("ship_date"), _due().alias("due_date"))


def dq_order_date_first(raw_sales: DataFrame) -> DataFrame:
    return _date_triplet(raw_sales.filter(order_date_first_failed()))


def dq_date_chain(raw_sales: DataFrame) -> DataFrame:
    return _date_triplet(raw_sales.filter(date_chain_failed()))


def dq_repair_preview(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.filter(repair_needed()).select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_sales").alias("old_sales"),
        "sls_quantity",
        F.col("sls_price").alias("old_price"),
        amounts.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        amounts.repair_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )


def reconcile_strict(raw_sales: DataFrame) -> DataFrame:
    """The strict alternative repair, as a report (it is never loaded)."""
    listed = amounts.amount_mismatch("sls_sales", "sls_quantity", "sls_price", absolute_price=True)
    return raw_sales.filter(listed).select(
        "sls_ord_num", "sls_prd_key",
        F.col("sls_sales").alias("old_sales"),
        amounts.strict_amount("sls_quantity", "sls_price").alias("new_sales"),
        "sls_quantity",
        F.col("sls_price").alias("old_price"),
        amounts.strict_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"),
    )


def sales_quarantine(raw_sales: DataFrame) -> DataFrame:
    """Sales lines with at least one unreadable date text, naming the columns.

    A text fails when it is neither NULL nor empty and does not give a date.
    """
    names = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

    def failed(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != F.lit("")) & dates.parse_date_text(c).isNull()

    flags = [F.when(failed(c), F.lit(c)) for c in names]
    bad = F.concat_ws(",", *flags)
    return raw_sales.select(*raw_sales.columns, bad.alias("bad_columns")) \
                    .filter(F.col("bad_columns") != F.lit(""))


# -- cleaned-layer checks -------------------------------------------------------
def dq_amount_identity(silver_sales: DataFrame) -> DataFrame:
    return silver_sales.filter(amount_identity_failed()) \
        .select("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")


def dq_key_coverage(silver_demo: DataFrame, silver_cust: DataFrame) -> DataFrame:
    """Demographics rows whose number matches a customer (each counted once), and all rows."""
    known = silver_cust.select(keys.join_key("cst_key").alias("_ck")) \
                       .filter(F.col("_ck").isNotNull()).distinct()
    joined = silver_demo.join(known, keys.join_key("cid") == F.col("_ck"), "left")
    return joined.agg(F.count_if(F.col("_ck").isNotNull()).alias("matched_rows"),
                      F.count(F.lit(1)).alias("total_rows"))


def dq_leftover_prefix(silver_demo: DataFrame) -> DataFrame:
    prefix = keys.DEMOGRAPHICS_PREFIX
    return silver_demo.filter(F.upper(F.substring("cid", 1, len(prefix))) == F.lit(prefix)) \
                      .select("cid")


def dq_gender_labels(silver_demo: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("gen").isin(list(codes.GENDER_LABELS)), F.lit(False))
    return silver_demo.filter(~ok).select("cid", "gen")


def _joined_rows(rows: DataFrame, key: Column, *lookups: tuple[DataFrame, Column]) -> DataFrame:
    """``rows`` with ``n``, the rows that left joins with the lookups would make of each.

    A lookup is reduced to the number of rows per key, so no joined pair is built.
    """
    n = F.lit(1).cast("bigint")
    for i, (lookup, on) in enumerate(lookups):
        counts = lookup.groupBy(on.alias(f"_k{i}")).agg(F.count(F.lit(1)).alias(f"_n{i}"))
        rows = rows.join(counts, key == F.col(f"_k{i}"), "left")
        n = n * F.coalesce(f"_n{i}", F.lit(1))
    return rows.withColumn("n", n)


def dq_join_fanout(silver_cust: DataFrame, silver_demo: DataFrame, silver_loc: DataFrame,
                   silver_prd: DataFrame, silver_cat: DataFrame, threshold: int = 1) -> DataFrame:
    """Ids whose row count after the enrichment joins exceeds ``threshold``."""
    number = keys.join_key("cid")
    cust = _joined_rows(silver_cust.select("cst_id", keys.join_key("cst_key").alias("_key")), F.col("_key"),
                        (silver_demo, number), (silver_loc, number))
    prod = _joined_rows(silver_prd.select("prd_id", "cat_id"), F.col("cat_id"), (silver_cat, F.col("id")))
    sums = [df.groupBy(F.lit(entity).alias("entity"), F.col(key).alias("id")).agg(F.sum("n").alias("n"))
            for entity, df, key in (("customer", cust, "cst_id"), ("product", prod, "prd_id"))]
    return sums[0].unionByName(sums[1]).filter(F.col("n") > threshold)


def dq_source_conflicts(silver_cust: DataFrame, silver_demo: DataFrame) -> DataFrame:
    d = silver_demo.select(keys.join_key("cid").alias("_k"), F.col("gen").alias("erp_gender"))
    pairs = silver_cust.join(d, keys.join_key("cst_key") == F.col("_k"), "inner") \
        .select(F.col("cst_gndr").alias("crm_gender"), "erp_gender") \
        .filter(F.coalesce(F.col("crm_gender") != F.col("erp_gender"), F.lit(False))) \
        .distinct()
    return pairs.select("crm_gender", "erp_gender",
                        codes.prefer_source("crm_gender", "erp_gender").alias("gender"))


# -- gold-layer checks ----------------------------------------------------------
def dq_referential_integrity(fact: DataFrame, dim_p: DataFrame, dim_c: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL or matches no dimension row, once per missing dimension.

    Keys holding a large share of the fact are salted so no task checks a hot
    product's or customer's lines alone.
    """
    cols = ["order_number", "product_key", "customer_key"]
    p = anti_join(fact, dim_p, "product_key", "product_key",
                  find_hot_keys(fact, "product_key")) \
        .select(*cols, F.lit("product").alias("missing"))
    c = anti_join(fact, dim_c, "customer_key", "customer_key",
                  find_hot_keys(fact, "customer_key")) \
        .select(*cols, F.lit("customer").alias("missing"))
    return p.unionByName(c)


def dq_current_product_clash(dim_p: DataFrame) -> DataFrame:
    return quality.duplicate_keys(dim_p, "product_number")


def dq_surrogate_keys(dim_c: DataFrame, dim_p: DataFrame) -> DataFrame:
    c = quality.key_range(dim_c, "customer_key").select(F.lit("dim_customers").alias("dimension"), "*")
    p = quality.key_range(dim_p, "product_key").select(F.lit("dim_products").alias("dimension"), "*")
    return c.unionByName(p)


# -- summaries ------------------------------------------------------------------
def dq_positive(silver_prd: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Rows with a NULL, zero or negative value, per checked column (zero counts included)."""
    cost = silver_prd.agg(F.count_if(quality.not_positive("prd_cost")).alias("bad_rows")) \
        .select(F.lit("silver").alias("layer"), F.lit("crm_prd_info").alias("table_name"),
                F.lit("prd_cost").alias("column_name"), "bad_rows")
    cols = ("sls_sales", "sls_quantity", "sls_price")
    sales = quality.count_failures(raw_sales, {c: quality.not_positive(c) for c in cols}) \
        .select(F.lit("bronze").alias("layer"), F.lit("crm_sales_details").alias("table_name"),
                F.col("check_name").alias("column_name"), F.col("failed_rows").alias("bad_rows"))
    return cost.unionByName(sales)


def dq_scorecard(raw_sales: DataFrame, silver_sales: DataFrame, raw_prd: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """Rows checked and failing for each row-level sales and product check: one
    scan of raw sales, one of cleaned sales and one windowed pass over products."""
    parts = [
        quality.count_failures(raw_sales, raw_sales_predicates(as_of)),
        quality.count_failures(silver_sales, {"dq_amount_identity": amount_identity_failed()}),
        quality.count_failures(with_next_start(raw_prd), {
            "dq_validity_range": validity_range_failed(),
            "dq_version_sequence": version_sequence_failed(),
        }),
    ]
    return _union(parts).select("check_name", "checked_rows", "failed_rows")


def dq_row_counts(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows and rows with a first-column value, per (layer, table)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"),
                    F.count(F.col(df.columns[0])).alias("keyed_rows"))
               .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                       "rows", "keyed_rows")
             for (layer, name), df in tables.items()]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- the checks in SQL (DuckDB dialect) over the raw tables, as an independent
# -- statement of each check's result; tests compare the checks with these.
def _sql_dates(table: str = "crm_sales_details") -> str:
    return (f"(SELECT *, {silver.sql_date('sls_order_dt')} AS o, {silver.sql_date('sls_ship_dt')} AS s, "
            f"{silver.sql_date('sls_due_dt')} AS d FROM {table})")


_RAW_WITH_DATES = _sql_dates()
_PRODUCTS_WITH_NEXT_START = """(SELECT *, lead(prd_start_dt) OVER (PARTITION BY prd_key
    ORDER BY prd_id NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST,
             prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST) AS next_start_dt
  FROM crm_prd_info)"""
_DATE_BOUNDS_WHERE = f"o IS NULL OR o < DATE '{EARLIEST_ORDER_DATE}' OR o > {silver.SQL_AS_OF_DATE}"
_ZERO_DATES_WHERE = "s IS NULL OR d IS NULL"
_ORDER_FIRST_WHERE = "o > s OR o > d"
_DATE_CHAIN_WHERE = "o > s OR s > d"
_REPAIR_WHERE = ("sls_sales IS NULL OR sls_sales <= 0 OR sls_quantity IS NULL OR sls_quantity <= 0 "
                 "OR sls_price IS NULL OR sls_price <= 0")
_AMOUNT_IDENTITY_WHERE = "sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * sls_price"
_WITH_SILVER = f"WITH {silver.SILVER_CTES}\n"

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT cst_id, count(*) AS n FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1"""

PRODUCT_ID_KEY_VIOLATIONS_SQL = """
SELECT prd_id, count(*) AS n FROM crm_prd_info GROUP BY prd_id
HAVING count(*) > 1 OR prd_id IS NULL"""

REPEATED_CUSTOMER_RECORDS_SQL = """
SELECT * FROM crm_cust_info WHERE cst_id IN (
  SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id HAVING count(*) > 1)"""

UNTRIMMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t} "
    f"WHERE {c} <> trim({c}, ' ')"
    for t, cols in UNTRIMMED_COLUMNS.items() for c in cols)

CODED_VALUE_PROFILE_SQL = "WITH counts AS (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS \"rows\" "
    f"FROM {t} GROUP BY {c}"
    for t, cols in CODED_COLUMNS.items() for c in cols) + """)
SELECT counts.*, n.distinct_values FROM counts JOIN (
  SELECT table_name, column_name, count(value) AS distinct_values FROM counts GROUP BY 1, 2) n
USING (table_name, column_name)"""

COLUMNS_WITH_NULLS_SQL = _WITH_SILVER + "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{t}' AS table_name, '{c}' AS column_name "
    f"WHERE EXISTS (SELECT 1 FROM {t if layer == 'bronze' else silver.SILVER_CTE_OF[t]} "
    f"WHERE {c} IS NULL)"
    for layer, t, c in NULL_CHECKED_COLUMNS)

UNACCEPTED_MAINTENANCE_SQL = f"""
SELECT id, m AS maintenance FROM (SELECT id, {silver.sql_no_breaks('maintenance')} AS m
                                  FROM erp_px_cat_g1v2) cleaned
WHERE m IS NOT NULL AND upper(m) NOT IN ('YES', 'NO')"""

LEFTOVER_COUNTRY_CODES_SQL = f"""
SELECT cid, cntry FROM ({silver.CLEANED_LOCATIONS_SQL}) cleaned
WHERE upper(cntry) IN ('US', 'USA', 'DE') OR cntry = ''"""

MAPPING_AUDIT_SQL = f"""
SELECT 'gen' AS column_name, gen AS raw_value, {silver.sql_erp_gender('gen')} AS clean_value
FROM (SELECT DISTINCT gen FROM erp_cust_az12) g
UNION ALL
SELECT 'cntry', cntry, {silver.sql_country('cntry')} FROM (SELECT DISTINCT cntry FROM erp_loc_a101) c"""

LATEST_CUSTOMER_DATES_SQL = """
SELECT cst_id, max(cst_create_date) AS cst_create_date, CAST(1 AS INTEGER) AS rank
FROM crm_cust_info WHERE cst_id <> 0 GROUP BY cst_id"""

FUTURE_BIRTH_DATES_SQL = f"""
SELECT cid, bdate, gen FROM ({silver.CLEANED_DEMOGRAPHICS_SQL}) cleaned
WHERE bdate > {silver.SQL_AS_OF_DATE}"""

DEMOGRAPHICS_KEY_COVERAGE_SQL = _WITH_SILVER + """
SELECT count(*) FILTER (WHERE upper(cid) IN (SELECT upper(cst_key) FROM silver_customers
                                             WHERE cst_key IS NOT NULL)) AS matched_rows,
       count(*) AS total_rows
FROM silver_demographics"""

UNMATCHED_LOCATION_IDS_SQL = """
SELECT cid, cid_new FROM (SELECT cid, replace(cid, '-', '') AS cid_new FROM erp_loc_a101) l
WHERE cid_new IS NOT NULL
  AND upper(cid_new) NOT IN (SELECT upper(cst_key) FROM crm_cust_info WHERE cst_key IS NOT NULL)"""

JOIN_FANOUT_SQL = _WITH_SILVER + """
SELECT 'customer' AS entity, c.cst_id AS id, count(*) AS n
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(c.cst_key) = upper(d.cid)
LEFT JOIN silver_locations l ON upper(c.cst_key) = upper(l.cid)
GROUP BY c.cst_id HAVING count(*) > 1
UNION ALL
SELECT 'product', p.prd_id, count(*) FROM silver_products p
LEFT JOIN silver_categories k ON p.cat_id = k.id
GROUP BY p.prd_id HAVING count(*) > 1"""

GENDER_SOURCE_CONFLICTS_SQL = _WITH_SILVER + """
SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender
FROM silver_customers c JOIN silver_demographics d ON upper(c.cst_key) = upper(d.cid)
WHERE c.cst_gndr <> d.gen"""

LEFTOVER_PREFIX_SQL = _WITH_SILVER + """
SELECT cid FROM silver_demographics WHERE upper(substr(cid, 1, 3)) = 'NAS'"""

UNLABELLED_GENDERS_SQL = _WITH_SILVER + """
SELECT cid, gen FROM silver_demographics
WHERE gen IS NULL OR gen NOT IN ('Male', 'Female', 'n/a')"""

AMOUNT_IDENTITY_SQL = _WITH_SILVER + f"""
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE {_AMOUNT_IDENTITY_WHERE}"""

NOT_POSITIVE_COUNTS_SQL = _WITH_SILVER + """
SELECT 'silver' AS layer, 'crm_prd_info' AS table_name, 'prd_cost' AS column_name,
       count(*) FILTER (WHERE prd_cost IS NULL OR prd_cost <= 0) AS bad_rows FROM silver_products
""" + "".join(
    f"UNION ALL SELECT 'bronze', 'crm_sales_details', '{c}', "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} <= 0) FROM crm_sales_details\n"
    for c in ("sls_sales", "sls_quantity", "sls_price"))

INVERTED_VALIDITY_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"""

VERSION_SEQUENCE_BREAKS_SQL = f"""
SELECT prd_id, prd_key, prd_start_dt, next_start_dt FROM {_PRODUCTS_WITH_NEXT_START} v
WHERE next_start_dt < prd_start_dt"""

ORDER_DATE_BOUNDS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_order_dt, o AS order_date FROM {_RAW_WITH_DATES} t
WHERE {_DATE_BOUNDS_WHERE}"""

MISSING_SHIP_OR_DUE_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_ship_dt, sls_due_dt FROM {_RAW_WITH_DATES} t
WHERE {_ZERO_DATES_WHERE}"""

ORDERED_AFTER_SHIP_OR_DUE_SQL = f"""
SELECT sls_ord_num, sls_prd_key, o AS order_date, s AS ship_date, d AS due_date
FROM {_RAW_WITH_DATES} t WHERE {_ORDER_FIRST_WHERE}"""

DATE_CHAIN_BREAKS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, o AS order_date, s AS ship_date, d AS due_date
FROM {_RAW_WITH_DATES} t WHERE {_DATE_CHAIN_WHERE}"""

REPAIR_PREVIEW_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_sales AS old_sales, sls_quantity, sls_price AS old_price,
       {silver.sql_repaired_amount()} AS new_sales, {silver.sql_repaired_price()} AS new_price
FROM crm_sales_details WHERE {_REPAIR_WHERE}"""

STRICT_RECONCILIATION_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_sales AS old_sales,
       CAST(sls_quantity * abs(sls_price) AS DECIMAL(22,2)) AS new_sales, sls_quantity,
       sls_price AS old_price,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN
                 CASE WHEN sls_quantity <> 0 THEN {silver.sql_round_div('sls_sales', 'sls_quantity', 4)} END
            ELSE sls_price END AS DECIMAL(24,4)) AS new_price
FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)"""


def sql_failed_text(c: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}, ' ') <> '' AND {silver.sql_date(c)} IS NULL)"


def _sql_unreadable(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {silver.sql_date(c)} IS NULL)"


UNREADABLE_DATE_LINES_SQL = f"""
SELECT * FROM (SELECT *, concat_ws(',',
    CASE WHEN {_sql_unreadable('sls_order_dt')} THEN 'sls_order_dt' END,
    CASE WHEN {_sql_unreadable('sls_ship_dt')} THEN 'sls_ship_dt' END,
    CASE WHEN {_sql_unreadable('sls_due_dt')} THEN 'sls_due_dt' END) AS bad_columns
  FROM crm_sales_details) t
WHERE bad_columns <> ''"""

CHECK_SCORECARD_SQL = _WITH_SILVER + f"""
SELECT check_name, checked_rows, failed_rows FROM (
  SELECT 'dq_date_bounds' AS check_name, count(*) AS checked_rows,
         count(*) FILTER (WHERE {_DATE_BOUNDS_WHERE}) AS failed_rows FROM {_RAW_WITH_DATES} a
  UNION ALL SELECT 'dq_zero_dates', count(*), count(*) FILTER (WHERE {_ZERO_DATES_WHERE})
    FROM {_RAW_WITH_DATES} b
  UNION ALL SELECT 'dq_order_date_first', count(*), count(*) FILTER (WHERE {_ORDER_FIRST_WHERE})
    FROM {_RAW_WITH_DATES} c
  UNION ALL SELECT 'dq_date_chain', count(*), count(*) FILTER (WHERE {_DATE_CHAIN_WHERE})
    FROM {_RAW_WITH_DATES} d
  UNION ALL SELECT 'dq_repair_preview', count(*), count(*) FILTER (WHERE {_REPAIR_WHERE})
    FROM crm_sales_details
  UNION ALL SELECT 'dq_amount_identity', count(*), count(*) FILTER (WHERE {_AMOUNT_IDENTITY_WHERE})
    FROM silver_sales
  UNION ALL SELECT 'dq_validity_range', count(*),
    count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM crm_prd_info
  UNION ALL SELECT 'dq_version_sequence', count(*),
    count(*) FILTER (WHERE next_start_dt < prd_start_dt) FROM {_PRODUCTS_WITH_NEXT_START} v
) card"""

_FIRST_COLUMNS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id",
                  "crm_sales_details": "sls_ord_num", "erp_cust_az12": "cid",
                  "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}

LAYER_ROW_COUNTS_SQL = _WITH_SILVER + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS \"rows\", count({c}) AS keyed_rows "
     f"FROM {t}" for t, c in _FIRST_COLUMNS.items()]
    + [f"SELECT 'silver', '{t}', count(*), count({c}) FROM {silver.SILVER_CTE_OF[t]}"
       for t, c in _FIRST_COLUMNS.items()])

_WITH_GOLD = f"WITH {gold.WAREHOUSE_CTES}\n"

REFERENTIAL_INTEGRITY_SQL = _WITH_GOLD + """
SELECT order_number, product_key, customer_key, 'product' AS missing FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
UNION ALL
SELECT order_number, product_key, customer_key, 'customer' FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)"""

CURRENT_PRODUCT_CLASH_SQL = _WITH_GOLD + """
SELECT product_number, count(*) AS n FROM dim_products GROUP BY product_number HAVING count(*) > 1"""

SURROGATE_KEY_RANGES_SQL = _WITH_GOLD + "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, count(*) AS \"rows\", count(DISTINCT {key}) AS distinct_keys, "
    f"min({key}) AS min_key, max({key}) AS max_key, "
    f"count(*) FILTER (WHERE {key} IS NULL) AS null_keys FROM {dim}"
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")))
