"""Every deterministic job against its SQL statement, on the sample tables and
on the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt

import pytest

from brickyard.plans import behaviour, checks, costing, forecast, gold, jobs, reports, silver
from conftest import assert_same_rows, data_dir, duck

CASES = {
    "load_bronze": (jobs.load_bronze, jobs.RAW_ROW_COUNTS_SQL),
    "load_silver": (jobs.load_silver, jobs.CLEANED_ROW_COUNTS_SQL),
    "dim_customers": (jobs.dim_customers, gold.DIM_CUSTOMERS_SQL),
    "dim_products": (jobs.dim_products, gold.DIM_PRODUCTS_SQL),
    "fact_sales": (jobs.fact_sales, gold.FACT_SALES_SQL),
    "sales_star": (jobs.sales_star, gold.SALES_STAR_SQL),
    "customer_history": (jobs.customer_history, gold.CUSTOMER_HISTORY_SQL),
    "order_fulfilment": (jobs.order_fulfilment, reports.ORDER_FULFILMENT_SQL),
    "product_price_history": (jobs.product_price_history, costing.PRICE_HISTORY_SQL),
    "customer_country_history": (jobs.customer_country_history, behaviour.COUNTRY_PERIODS_SQL),
    "demand_forecast": (jobs.demand_forecast, forecast.forecast_sql(dt.date(2024, 10, 1))),
    "customer_retention": (jobs.customer_retention, behaviour.RETENTION_SQL),
    "products_bought_together": (jobs.products_bought_together, behaviour.BOUGHT_TOGETHER_SQL),
    "returns_and_cancellations": (jobs.returns_and_cancellations, behaviour.RETURNS_SQL),
    "sales_at_product_version": (jobs.sales_at_product_version, costing.SALES_AT_VERSION_SQL),
    "rename_column": (jobs.rename_column, jobs.RENAMED_CUSTOMER_GENDER_SQL),
    "customer_search": (jobs.customer_search, jobs.CUSTOMER_NAME_SEARCH_SQL),
    "sales_quarantine": (jobs.sales_quarantine, checks.UNREADABLE_DATE_LINES_SQL),
    "latest_customer_dates": (jobs.latest_customer_dates, checks.LATEST_CUSTOMER_DATES_SQL),
    "dq_row_counts": (jobs.dq_row_counts, checks.LAYER_ROW_COUNTS_SQL),
    "dq_duplicate_keys": (jobs.dq_duplicate_keys, checks.DUPLICATE_CUSTOMER_IDS_SQL),
    "dq_primary_key": (jobs.dq_primary_key, checks.PRODUCT_ID_KEY_VIOLATIONS_SQL),
    "dq_key_records": (jobs.dq_key_records, checks.REPEATED_CUSTOMER_RECORDS_SQL),
    "dq_untrimmed": (jobs.dq_untrimmed, checks.UNTRIMMED_VALUES_SQL),
    "dq_domain_profile": (jobs.dq_domain_profile, checks.CODED_VALUE_PROFILE_SQL),
    "dq_null_values": (jobs.dq_null_values, checks.COLUMNS_WITH_NULLS_SQL),
    "dq_accepted_values": (jobs.dq_accepted_values, checks.UNACCEPTED_MAINTENANCE_SQL),
    "dq_leftover_codes": (jobs.dq_leftover_codes, checks.LEFTOVER_COUNTRY_CODES_SQL),
    "dq_mapping_audit": (jobs.dq_mapping_audit, checks.MAPPING_AUDIT_SQL),
    "dq_future_dates": (jobs.dq_future_dates, checks.FUTURE_BIRTH_DATES_SQL),
    "dq_key_coverage": (jobs.dq_key_coverage, checks.DEMOGRAPHICS_KEY_COVERAGE_SQL),
    "dq_unmatched_keys": (jobs.dq_unmatched_keys, checks.UNMATCHED_LOCATION_IDS_SQL),
    "dq_join_fanout": (jobs.dq_join_fanout, checks.JOIN_FANOUT_SQL),
    "dq_source_conflicts": (jobs.dq_source_conflicts, checks.GENDER_SOURCE_CONFLICTS_SQL),
    "dq_referential_integrity": (jobs.dq_referential_integrity, checks.REFERENTIAL_INTEGRITY_SQL),
    "dq_leftover_prefix": (jobs.dq_leftover_prefix, checks.LEFTOVER_PREFIX_SQL),
    "dq_gender_labels": (jobs.dq_gender_labels, checks.UNLABELLED_GENDERS_SQL),
    "dq_current_product_clash": (jobs.dq_current_product_clash, checks.CURRENT_PRODUCT_CLASH_SQL),
    "dq_surrogate_keys": (jobs.dq_surrogate_keys, checks.SURROGATE_KEY_RANGES_SQL),
    "dq_scorecard": (jobs.dq_scorecard, checks.CHECK_SCORECARD_SQL),
    "dq_positive": (jobs.dq_positive, checks.NOT_POSITIVE_COUNTS_SQL),
    "dq_validity_range": (jobs.dq_validity_range, checks.INVERTED_VALIDITY_SQL),
    "dq_version_sequence": (jobs.dq_version_sequence, checks.VERSION_SEQUENCE_BREAKS_SQL),
    "dq_date_bounds": (jobs.dq_date_bounds, checks.ORDER_DATE_BOUNDS_SQL),
    "dq_zero_dates": (jobs.dq_zero_dates, checks.MISSING_SHIP_OR_DUE_SQL),
    "dq_order_date_first": (jobs.dq_order_date_first, checks.ORDERED_AFTER_SHIP_OR_DUE_SQL),
    "dq_date_chain": (jobs.dq_date_chain, checks.DATE_CHAIN_BREAKS_SQL),
    "dq_amount_identity": (jobs.dq_amount_identity, checks.AMOUNT_IDENTITY_SQL),
    "dq_repair_preview": (jobs.dq_repair_preview, checks.REPAIR_PREVIEW_SQL),
    "reconcile_strict": (jobs.reconcile_strict, checks.STRICT_RECONCILIATION_SQL),
    "explore_dimensions": (jobs.explore_dimensions, reports.DIMENSION_MEMBERS_SQL),
    "date_range_summary": (jobs.date_range_summary, reports.DATE_RANGE_SQL),
    "sales_measures": (jobs.sales_measures, reports.KEY_MEASURES_SQL),
    "sales_by_country": (jobs.sales_by_country, reports.SALES_BY_COUNTRY_SQL),
    "sales_by_category": (jobs.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    "top_products": (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    "top_customers": (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    "monthly_sales_trend": (jobs.monthly_sales_trend, reports.MONTHLY_TREND_SQL),
    "cumulative_sales": (jobs.cumulative_sales, reports.CUMULATIVE_MONTHLY_SQL),
    "category_share": (jobs.category_share, reports.CATEGORY_SHARE_SQL),
    "product_yearly_performance": (jobs.product_yearly_performance, reports.PRODUCT_YEARS_SQL),
    "customer_segments": (jobs.customer_segments, reports.CUSTOMER_SEGMENTS_SQL),
    "product_cost_segments": (jobs.product_cost_segments, reports.COST_BAND_COUNTS_SQL),
    "customer_report": (jobs.customer_report, reports.CUSTOMER_SUMMARY_SQL),
    "product_report": (jobs.product_report, reports.PRODUCT_SUMMARY_SQL),
    "layer_reconciliation": (jobs.layer_reconciliation, jobs.LAYER_RECONCILIATION_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, jobs.STORED_TABLE_SIZES_SQL),
    "sales_stream_silver": (jobs.sales_stream_silver, jobs.STREAMED_CLEAN_SALES_SQL),
    "daily_revenue_stream": (jobs.daily_revenue_stream, jobs.DAILY_REVENUE_SQL),
}

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)


CLEANED = {
    "silver_customers": (jobs.silver_customers, silver.CLEANED_CUSTOMERS_SQL),
    "silver_products": (jobs.silver_products, silver.CLEANED_PRODUCTS_SQL),
    "silver_sales": (jobs.silver_sales, silver.CLEANED_SALES_SQL),
    "silver_demographics": (jobs.silver_demographics, silver.CLEANED_DEMOGRAPHICS_SQL),
    "silver_locations": (jobs.silver_locations, silver.CLEANED_LOCATIONS_SQL),
    "silver_categories": (jobs.silver_categories, silver.CLEANED_CATEGORIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CLEANED))
def test_cleaning_job_matches_sql(spark, folder, name):
    """The stored cleaned table equals its SQL statement, with one load time on every row."""
    job, sql = CLEANED[name]
    stored = job(spark, folder)
    assert stored.columns[-1] == "dwh_create_date"
    assert stored.select("dwh_create_date").distinct().count() == 1
    assert_same_rows(stored.drop("dwh_create_date"), duck(folder), sql)
