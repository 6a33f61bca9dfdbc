"""Every deterministic job equals its reference SQL run by DuckDB over the
same tables, on the regular and on the odd (nulls, repeats) data."""

import pytest

from tillstar import jobs
from tillstar.operators import (
    baskets_sql, clean_sql, customers_sql, geography_sql, history_sql, kpi_sql, marts_sql, products_sql, quality_sql,
    segment_history_sql, slices_sql, staging_sql,
)

from .oracle import diff

CASES = {
    "clean_sales": (jobs.clean_sales, clean_sql.CLEAN_SALES_SQL),
    "clean_report": (jobs.clean_report, clean_sql.CLEAN_REPORT_SQL),
    "build_dim_date": (jobs.build_dim_date, clean_sql.BUILD_DIM_DATE_SQL),
    "build_dim_country": (jobs.build_dim_country, clean_sql.BUILD_DIM_COUNTRY_SQL),
    "build_dim_product": (jobs.build_dim_product, clean_sql.BUILD_DIM_PRODUCT_SQL),
    "build_dim_customer": (jobs.build_dim_customer, clean_sql.BUILD_DIM_CUSTOMER_SQL),
    "clean_staging": (jobs.clean_staging, staging_sql.CLEAN_STAGING_SQL),
    "dim_date_from_staging": (jobs.dim_date_from_staging, staging_sql.DIM_DATE_FROM_STAGING_SQL),
    "dim_product_from_staging": (jobs.dim_product_from_staging, staging_sql.DIM_PRODUCT_FROM_STAGING_SQL),
    "dim_customer_from_staging": (jobs.dim_customer_from_staging, staging_sql.DIM_CUSTOMER_FROM_STAGING_SQL),
    "revenue_monthly": (jobs.revenue_monthly, marts_sql.REVENUE_MONTHLY_SQL),
    "returns_monthly": (jobs.returns_monthly, marts_sql.RETURNS_MONTHLY_SQL),
    "product_sales": (jobs.product_sales, marts_sql.PRODUCT_SALES_SQL),
    "country_sales": (jobs.country_sales, marts_sql.COUNTRY_SALES_SQL),
    "customer_rfm": (jobs.customer_rfm, marts_sql.CUSTOMER_RFM_SQL),
    "country_month_sales": (jobs.country_month_sales, marts_sql.COUNTRY_MONTH_SALES_SQL),
    "product_returns": (jobs.product_returns, marts_sql.PRODUCT_RETURNS_SQL),
    "customer_lifetime": (jobs.customer_lifetime, marts_sql.CUSTOMER_LIFETIME_SQL),
    "match_returns": (jobs.match_returns, baskets_sql.MATCH_RETURNS_SQL),
    "basket_rules": (jobs.basket_rules, baskets_sql.BASKET_RULES_SQL),
    "rejected_lines": (jobs.rejected_lines, clean_sql.REJECTED_LINES_SQL),
    "build_customer_history": (lambda s, f: jobs.build_customer_history(s, f).drop("version_key"), history_sql.CUSTOMER_HISTORY_SQL),
    "cohort_retention": (jobs.cohort_retention, marts_sql.COHORT_RETENTION_SQL),
    "kpi_summary": (jobs.kpi_summary, kpi_sql.KPI_SUMMARY_SQL),
    "export_kpi_json": (jobs.export_kpi_json, kpi_sql.KPI_SUMMARY_SQL),
    "export_result_csv": (jobs.export_result_csv, marts_sql.REVENUE_MONTHLY_SQL),
    "revenue_trend": (jobs.revenue_trend, kpi_sql.REVENUE_TREND_SQL),
    "seasonality_by_month": (jobs.seasonality_by_month, kpi_sql.SEASONALITY_BY_MONTH_SQL),
    "seasonality_by_dow": (jobs.seasonality_by_dow, kpi_sql.SEASONALITY_BY_DOW_SQL),
    "aov_by_dow": (jobs.aov_by_dow, kpi_sql.AOV_BY_DOW_SQL),
    "abc_products": (jobs.abc_products, products_sql.ABC_PRODUCTS_SQL),
    "abc_products_compat": (jobs.abc_products_compat, products_sql.ABC_PRODUCTS_COMPAT_SQL),
    "abc_summary": (jobs.abc_summary, products_sql.ABC_SUMMARY_SQL),
    "abc_ranked": (jobs.abc_ranked, products_sql.ABC_RANKED_SQL),
    "pareto_curve": (jobs.pareto_curve, products_sql.PARETO_CURVE_SQL),
    "top_products": (jobs.top_products, products_sql.TOP_PRODUCTS_SQL),
    "revenue_by_category": (jobs.revenue_by_category, products_sql.REVENUE_BY_CATEGORY_SQL),
    "returns_by_category": (jobs.returns_by_category, products_sql.RETURNS_BY_CATEGORY_SQL),
    "top_countries": (jobs.top_countries, geography_sql.TOP_COUNTRIES_SQL),
    "top_export_countries": (jobs.top_export_countries, geography_sql.TOP_EXPORT_COUNTRIES_SQL),
    "revenue_by_region": (jobs.revenue_by_region, geography_sql.REVENUE_BY_REGION_SQL),
    "home_market_share": (jobs.home_market_share, geography_sql.HOME_MARKET_SHARE_SQL),
    "rfm_scores": (jobs.rfm_scores, customers_sql.RFM_SCORES_SQL),
    "rfm_segments": (jobs.rfm_segments, customers_sql.RFM_SEGMENTS_SQL),
    "segment_history": (jobs.segment_history, segment_history_sql.SEGMENT_HISTORY_SQL),
    "restated_months": (jobs.restated_months, staging_sql.RESTATED_MONTHS_SQL),
    "rfm_segment_profile": (jobs.rfm_segment_profile, customers_sql.RFM_SEGMENT_PROFILE_SQL),
    "monetary_quintiles": (jobs.monetary_quintiles, customers_sql.MONETARY_QUINTILES_SQL),
    "cohort_matrix": (jobs.cohort_matrix, customers_sql.COHORT_MATRIX_SQL),
    "rfm_points": (jobs.rfm_points, customers_sql.RFM_POINTS_SQL),
    "daily_sales": (jobs.daily_sales, slices_sql.DAILY_SALES_SQL),
    "daily_orders": (jobs.daily_orders, slices_sql.DAILY_ORDERS_SQL),
    "slice_domains": (jobs.slice_domains, slices_sql.SLICE_DOMAINS_SQL),
    "slice_sales": (jobs.slice_sales, slices_sql.SLICE_SALES_SQL),
    "slice_orders": (jobs.slice_orders, slices_sql.SLICE_ORDERS_SQL),
    "slice_kpis": (jobs.slice_kpis, slices_sql.SLICE_KPIS_SQL),
    "slice_by_month": (jobs.slice_by_month, slices_sql.SLICE_BY_MONTH_SQL),
    "slice_by_category": (jobs.slice_by_category, slices_sql.SLICE_BY_CATEGORY_SQL),
    "slice_top_countries": (jobs.slice_top_countries, slices_sql.SLICE_TOP_COUNTRIES_SQL),
    "slice_top_products": (jobs.slice_top_products, slices_sql.SLICE_TOP_PRODUCTS_SQL),
    "reconcile_counts": (jobs.reconcile_counts, quality_sql.RECONCILE_COUNTS_SQL),
    "publish_marts": (jobs.publish_marts, quality_sql.PUBLISH_MARTS_SQL),
    "jdbc_round_trip": (jobs.jdbc_round_trip, quality_sql.JDBC_ROUND_TRIP_SQL),
    "check_constraints": (jobs.check_constraints, quality_sql.CHECK_CONSTRAINTS_SQL),
    "extract_raw_snapshot": (jobs.extract_raw_snapshot, quality_sql.RAW_SNAPSHOT_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, quality_sql.REFRESH_WAREHOUSE_SQL),
    "analytics_reports": (jobs.analytics_reports, quality_sql.ANALYTICS_REPORTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    assert diff(job(spark, sf001), duck_sf001, sql) is None


ODD_CASES = tuple(sorted(CASES))


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name):
    job, sql = CASES[name]
    assert diff(job(spark, odd), duck_odd, sql) is None
