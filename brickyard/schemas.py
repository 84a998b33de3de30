"""Declared schemas of every stored table, in column order.

The raw (bronze) schemas are the feeds' own; the cleaned (silver) schemas add
the load time; the gold schemas are the published star schema.  Nothing is
inferred: readers cast to these types so a feed that changes shape fails
loudly instead of changing the warehouse silently.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def schema_from_text(spec: str) -> T.StructType:
    """Schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


# Raw feeds, in load order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": schema_from_text(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": schema_from_text(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
        "prd_start_dt date, prd_end_dt date"
    ),
    "crm_sales_details": schema_from_text(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt string, "
        "sls_ship_dt string, sls_due_dt string, sls_sales bigint, sls_quantity bigint, "
        "sls_price decimal(10,2)"
    ),
    "erp_loc_a101": schema_from_text("cid string, cntry string"),
    "erp_cust_az12": schema_from_text("cid string, bdate date, gen string"),
    "erp_px_cat_g1v2": schema_from_text("id string, cat string, subcat string, maintenance string"),
}

# Tables delivered beside the nightly feeds, which are no part of the warehouse layers.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "crm_sales_notes": schema_from_text("nte_ord_num string, nte_prd_key string, nte_kind string"),
    "erp_loc_loads": schema_from_text("cid string, cntry string, load_dt date"),
}

# Load order of the raw layer.
FEED_ORDER: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Date texts that stay text in the raw layer and are typed by the cleaning.
DATE_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "crm_sales_details": ("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
}

SILVER_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": schema_from_text(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp"
    ),
    "crm_prd_info": schema_from_text(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp"
    ),
    "crm_sales_details": schema_from_text(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity bigint, "
        "sls_price decimal(10,2), dwh_create_date timestamp"
    ),
    "erp_loc_a101": schema_from_text("cid string, cntry string, dwh_create_date timestamp"),
    "erp_cust_az12": schema_from_text("cid string, bdate date, gen string, dwh_create_date timestamp"),
    "erp_px_cat_g1v2": schema_from_text(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp"
    ),
}

GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": schema_from_text(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": schema_from_text(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "product_cost bigint, product_line string, start_date date"
    ),
    "fact_sales": schema_from_text(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity bigint, "
        "price decimal(10,2)"
    ),
}

LAYER_SCHEMAS: dict[str, dict[str, T.StructType]] = {
    "bronze": RAW_SCHEMAS,
    "silver": SILVER_SCHEMAS,
    "gold": GOLD_SCHEMAS,
}
