"""Every job with a statable result against its DuckDB statement, on real tables."""

import os

import pytest

from tests.compare import compare, duckdb_over
from tidewater.plans import (
    case_groups, cases, changes, dimensions, hierarchy, products, releases, sales, summaries, trips, wide_sales,
)
from tidewater.plans import (
    case_groups_sql, cases_sql, changes_sql, dimensions_sql, hierarchy_sql, products_sql, releases_sql, sales_sql, summaries_sql,
    trips_sql, wide_sales_sql,
)
from tidewater.streaming import case_dumps

PAIRS = {
    "monthly_customer_sales": (sales.monthly_customer_sales, sales_sql.MONTHLY_CUSTOMER_SALES),
    "monthly_customer_sales_backfill": (sales.monthly_customer_sales_backfill,
                                        sales_sql.MONTHLY_CUSTOMER_SALES_BACKFILL),
    "warehouse_customer_sales": (sales.warehouse_customer_sales, sales_sql.WAREHOUSE_CUSTOMER_SALES),
    "warehouse_sales_month_replace": (sales.warehouse_sales_month_replace,
                                      sales_sql.ALL_MONTHS_CUSTOMER_SALES),
    "fact_current_lines": (sales.fact_current_lines, sales_sql.FACT_CURRENT_LINES),
    "fact_late_arrivals": (sales.fact_late_arrivals, sales_sql.FACT_LATE_ARRIVALS),
    "orphan_sales_quarantine": (sales.orphan_sales_quarantine, sales_sql.ORPHAN_SALES),
    "load_vs_order_month_totals": (sales.load_vs_order_month_totals,
                                   sales_sql.LOAD_VS_ORDER_MONTH_TOTALS),
    "sales_by_currency_month": (sales.sales_by_currency_month, sales_sql.SALES_BY_CURRENCY_MONTH),
    "sales_by_customer_month": (sales.sales_by_customer_month, sales_sql.SALES_BY_CUSTOMER_MONTH),
    "sales_by_salary_bucket_month": (sales.sales_by_salary_bucket_month,
                                     sales_sql.SALES_BY_SALARY_BUCKET_MONTH),
    "sales_by_title_month": (sales.sales_by_title_month, sales_sql.SALES_BY_TITLE_MONTH),
    "sales_by_gender_marital": (sales.sales_by_gender_marital, sales_sql.SALES_BY_GENDER_MARITAL),
    "customer_lifetime_sales": (sales.customer_lifetime_sales, sales_sql.CUSTOMER_LIFETIME_SALES),
    "top_customers_per_month": (sales.top_customers_per_month, sales_sql.TOP_CUSTOMERS_PER_MONTH),
    "monthly_sales_growth": (sales.monthly_sales_growth, sales_sql.MONTHLY_SALES_GROWTH),
    "product_monthly_sales": (sales.product_monthly_sales, sales_sql.PRODUCT_MONTHLY_SALES),
    "customer_cohort_sales": (sales.customer_cohort_sales, sales_sql.CUSTOMER_COHORT_SALES),
    "territory_sales_month": (sales.territory_sales_month, sales_sql.TERRITORY_SALES_MONTH),
    "dim_customer_load": (dimensions.dim_customer_load, dimensions_sql.DIM_CUSTOMER),
    "dim_employee_load": (dimensions.dim_employee_load, dimensions_sql.DIM_EMPLOYEE),
    "dim_account_load": (dimensions.dim_account_load, dimensions_sql.DIM_ACCOUNT),
    "dim_product_load": (dimensions.dim_product_load, dimensions_sql.DIM_PRODUCT),
    "currency_dimension_read": (dimensions.currency_dimension_read, dimensions_sql.CURRENCY_DIMENSION),
    "customer_preview": (dimensions.customer_preview, dimensions_sql.CUSTOMER_PREVIEW),
    "dim_customer_conformance": (dimensions.dim_customer_conformance,
                                 dimensions_sql.CUSTOMER_CONFORMANCE),
    "customer_duplicate_keys": (dimensions.customer_duplicate_keys,
                                dimensions_sql.CUSTOMER_DUPLICATE_KEYS),
    "customer_code_quality": (dimensions.customer_code_quality, dimensions_sql.CUSTOMER_CODE_QUALITY),
    "salary_bucket_counts": (dimensions.salary_bucket_counts, dimensions_sql.SALARY_BUCKET_COUNTS),
    "customer_identity_clusters": (dimensions.customer_identity_clusters,
                                   dimensions_sql.CUSTOMER_IDENTITY_CLUSTERS),
    "employee_current_roster": (dimensions.employee_current_roster,
                                dimensions_sql.EMPLOYEE_CURRENT_ROSTER),
    "employee_department_headcount": (dimensions.employee_department_headcount,
                                      dimensions_sql.EMPLOYEE_DEPARTMENT_HEADCOUNT),
    "product_current_version": (dimensions.product_current_version,
                                dimensions_sql.PRODUCT_CURRENT_VERSION),
    "product_cost_changes": (dimensions.product_cost_changes, dimensions_sql.PRODUCT_COST_CHANGES),
    "employee_hierarchy_paths": (hierarchy.employee_hierarchy_paths,
                                 hierarchy_sql.EMPLOYEE_HIERARCHY_PATHS),
    "manager_span_of_control": (hierarchy.manager_span_of_control,
                                hierarchy_sql.MANAGER_SPAN_OF_CONTROL),
    "account_tree_levels": (hierarchy.account_tree_levels, hierarchy_sql.ACCOUNT_TREE_LEVELS),
    "clean_trips": (trips.clean_trips, trips_sql.CLEAN_TRIPS),
    "trip_cleaning_funnel": (trips.trip_cleaning_funnel, trips_sql.TRIP_CLEANING_FUNNEL),
    "trip_profile_typed": (trips.trip_profile_typed, trips_sql.TRIP_PROFILE_TYPED),
    "trip_zone_pairs": (trips.trip_zone_pairs, trips_sql.TRIP_ZONE_PAIRS),
    "trip_hourly_volume": (trips.trip_hourly_volume, trips_sql.TRIP_HOURLY_VOLUME),
    "trip_vendor_daily": (trips.trip_vendor_daily, trips_sql.TRIP_VENDOR_DAILY),
    "trip_duplicate_rows": (trips.trip_duplicate_rows, trips_sql.TRIP_DUPLICATE_ROWS),
    "trip_out_of_range_times": (trips.trip_out_of_range_times, trips_sql.TRIP_OUT_OF_RANGE_TIMES),
    "trip_pickup_zone_counts": (trips.trip_pickup_zone_counts, trips_sql.TRIP_PICKUP_ZONE_COUNTS),
    "trip_fare_linear_fit": (trips.trip_fare_linear_fit, trips_sql.TRIP_FARE_LINEAR_FIT),
    "normalize_cases": (cases.normalize_cases, cases_sql.NORMALIZE_CASES),
    "case_rows_per_timekey": (cases.case_rows_per_timekey, cases_sql.CASE_ROWS_PER_TIMEKEY),
    "cases_daily_by_state": (cases.cases_daily_by_state, cases_sql.CASES_DAILY_BY_STATE),
    "case_records_latest": (cases.case_records_latest, cases_sql.CASE_RECORDS_LATEST),
    "cases_status_summary": (cases.cases_status_summary, cases_sql.CASES_STATUS_SUMMARY),
    "case_age_distribution": (cases.case_age_distribution, cases_sql.CASE_AGE_DISTRIBUTION),
    "case_date_quality": (cases.case_date_quality, cases_sql.CASE_DATE_QUALITY),
    "land_api_records": (cases.land_api_records, cases_sql.LAND_API_RECORDS),
    "api_fetch_summary": (cases.api_fetch_summary, cases_sql.API_FETCH_SUMMARY),
    "case_reporting_lag": (cases.case_reporting_lag, cases_sql.CASE_REPORTING_LAG),
    "trip_payment_mix": (trips.trip_payment_mix, trips_sql.TRIP_PAYMENT_MIX),
    "sales_wide_table": (wide_sales.sales_wide_table, wide_sales_sql.SALES_WIDE_TABLE),
    "customer_geography_sales": (wide_sales.customer_geography_sales, wide_sales_sql.CUSTOMER_GEOGRAPHY_SALES),
    "customer_join_tables": (wide_sales.customer_join_tables, wide_sales_sql.CUSTOMER_JOIN_TABLES),
    "sales_restatement_history": (changes.sales_restatement_history, changes_sql.SALES_RESTATEMENT_HISTORY),
    "dim_customer_history": (changes.dim_customer_history, changes_sql.DIM_CUSTOMER_HISTORY),
    "products_bought_together": (products.products_bought_together, products_sql.PRODUCTS_BOUGHT_TOGETHER),
    "case_outbreak_clusters": (case_groups.case_outbreak_clusters, case_groups_sql.CASE_OUTBREAK_CLUSTERS),
    "case_public_extract": (case_groups.case_public_extract, case_groups_sql.CASE_PUBLIC_EXTRACT),
    "star_schema_release": (releases.star_schema_release, releases_sql.STAR_SCHEMA_RELEASE),
    "customer_data_retention": (releases.customer_data_retention, releases_sql.CUSTOMER_DATA_RETENTION),
    "trip_fleet_peaks": (trips.trip_fleet_peaks, trips_sql.TRIP_FLEET_PEAKS),
    "sales_subtotals": (summaries.sales_subtotals, summaries_sql.SALES_SUBTOTALS),
    "stream_case_dumps": (case_dumps.stream_case_dumps, cases_sql.CURRENT_CASES),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_duckdb_statement(spark, dataset, name):
    folder, con = dataset
    job, sql = PAIRS[name]
    compare(job(spark, folder), con, sql)


@pytest.mark.parametrize("name", ["trip_hourly_volume", "trip_out_of_range_times", "case_reporting_lag",
                                  "customer_lifetime_sales", "dim_product_load", "normalize_cases"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        job, sql = PAIRS[name]
        compare(job(spark, folder), duckdb_over(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
