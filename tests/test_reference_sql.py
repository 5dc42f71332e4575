"""Every query with reference SQL returns the same rows in Spark and DuckDB."""

import pytest

from tradelens import jobs
from tradelens.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "clean_orders": (jobs.clean_orders, ref.CLEAN_ORDERS),
    "transactions": (jobs.transactions, ref.TRANSACTIONS),
    "join_orders_items_right": (jobs.join_orders_items_right, ref.ORDERS_WITH_ITEMS),
    "product_dimension": (jobs.product_dimension, ref.PRODUCT_DIMENSION),
    "product_sales": (jobs.product_sales, ref.PRODUCT_SALES_2018),
    "sales_mart": (jobs.sales_mart, ref.SALES_MART),
    "customer_mart": (jobs.customer_mart, ref.CUSTOMER_MART),
    "seller_mart": (jobs.seller_mart, ref.SELLER_MART),
    "zip_centroids": (jobs.zip_centroids, ref.ZIP_CENTROIDS),
    "filter_date_range": (jobs.filter_sales_by_date, ref.SALES_FIRST_HALF_2018),
    "missing_geo_by_city": (jobs.missing_geo_by_city, ref.MISSING_GEO_BY_CITY),
    "monthly_sales": (jobs.monthly_sales, ref.MONTHLY_SALES_2018),
    "monthly_sales_vs_average": (jobs.monthly_sales_vs_average, ref.MONTHLY_SALES_VS_AVERAGE_2018),
    "category_month_counts": (jobs.category_month_counts, ref.CATEGORY_MONTH_COUNTS),
    "top_categories_per_month": (jobs.top_categories_per_month, ref.TOP_CATEGORIES_PER_MONTH),
    "peak_top_categories": (jobs.peak_top_categories, ref.PEAK_TOP_CATEGORIES),
    "sales_trend_yearly": (jobs.sales_trend_yearly, ref.SALES_TREND_YEARLY),
    "sales_trend_quarterly": (jobs.sales_trend_quarterly, ref.SALES_TREND_QUARTERLY),
    "sales_trend_monthly": (jobs.sales_trend_monthly, ref.SALES_TREND_MONTHLY),
    "sales_trend_weekly": (jobs.sales_trend_weekly, ref.SALES_TREND_WEEKLY),
    "category_sales_trend_monthly": (jobs.category_sales_trend_monthly, ref.CATEGORY_SALES_TREND_MONTHLY),
    "sales_kpis": (jobs.sales_kpis, ref.SALES_KPIS),
    "state_kpis": (jobs.state_kpis, ref.STATE_KPIS),
    "seller_scorecard": (jobs.seller_scorecard, ref.SELLER_SCORECARD),
    "best_categories": (jobs.best_categories, ref.BEST_CATEGORIES),
    "worst_categories": (jobs.worst_categories, ref.WORST_CATEGORIES),
    "latest_sales_preview": (jobs.latest_sales_preview, ref.LATEST_SALES_PREVIEW),
    "time_bounds": (jobs.time_bounds, ref.TIME_BOUNDS),
    "order_status_distribution": (jobs.order_status_distribution, ref.ORDER_STATUS_DISTRIBUTION),
    "review_score_distribution": (jobs.review_score_distribution, ref.REVIEW_SCORE_DISTRIBUTION),
    "payment_type_distribution": (jobs.payment_type_distribution, ref.PAYMENT_TYPE_DISTRIBUTION),
    "delivery_days": (jobs.delivery_days, ref.DELIVERY_DAYS),
    "delivery_performance_share": (jobs.delivery_performance_share, ref.DELIVERY_PERFORMANCE_SHARE),
    "delivery_success_rate": (jobs.delivery_success_rate, ref.DELIVERY_SUCCESS_RATE),
    "avg_delivery_days": (jobs.avg_delivery_days, ref.AVG_DELIVERY_DAYS),
    "delivery_late_rate": (jobs.delivery_late_rate, ref.DELIVERY_LATE_RATE),
    "avg_review_score": (jobs.avg_review_score, ref.AVG_REVIEW_SCORE),
    "review_score_by_delivery_class": (jobs.review_score_by_delivery_class, ref.REVIEW_SCORE_BY_DELIVERY_CLASS),
    "rfm_metrics": (jobs.rfm_metrics, ref.RFM_METRICS),
    "rfm_scores": (jobs.rfm_scores, ref.RFM_SCORES),
    "rfm_bin_counts": (jobs.rfm_bin_counts, ref.RFM_BIN_COUNTS),
    "customer_segments": (jobs.customer_segments, ref.CUSTOMER_SEGMENTS),
    "segment_distribution": (jobs.segment_distribution, ref.SEGMENT_DISTRIBUTION),
    "top_city_segments": (jobs.top_city_segments, ref.TOP_CITY_SEGMENTS),
    "user_counts": (jobs.user_counts, ref.USER_COUNTS),
    "value_counts": (jobs.value_counts, ref.FREQUENCY_COUNTS),
    "describe_numeric": (jobs.describe_numeric, ref.DESCRIBE_RFM),
    "seller_points": (jobs.seller_points, ref.SELLER_POINTS),
    "map_center": (jobs.map_center, ref.MAP_CENTER),
    "data_quality_report": (jobs.data_quality_report, ref.DATA_QUALITY),
    "duplicate_rows": (jobs.duplicate_rows, ref.GEOLOCATION_DUPLICATES),
    "period_labels": (jobs.period_labels, ref.PERIOD_LABELS),
    "streaming_monthly_sales": (jobs.streaming_monthly_sales, ref.MONTHLY_ITEM_SALES),
    "streaming_order_status_counts": (jobs.streaming_order_status_counts, ref.ORDER_STATUS_COUNTS),
    "join_orders_items_left": (jobs.join_orders_items_left, ref.JOIN_ORDERS_ITEMS_LEFT),
    "join_payments": (jobs.join_payments, ref.JOIN_PAYMENTS),
    "join_reviews": (jobs.join_reviews, ref.JOIN_REVIEWS),
    "drop_duplicates": (jobs.drop_duplicates, ref.DISTINCT_GEOLOCATION),
    "filter_year": (jobs.filter_year, ref.TRANSACTIONS_2018),
    "date_parts": (jobs.date_parts, ref.DATE_PARTS),
    "line_sales": (jobs.line_sales, ref.LINE_SALES),
    "delivery_performance": (jobs.delivery_performance, ref.DELIVERY_PERFORMANCE),
    "drop_incomplete": (jobs.drop_incomplete, ref.COMPLETE_PRODUCTS),
    "join_category_translation": (jobs.join_category_translation, ref.PRODUCTS_WITH_TRANSLATION),
    "join_customers": (jobs.join_customers, ref.TRANSACTIONS_WITH_CUSTOMERS),
    "join_geolocation": (jobs.join_geolocation, ref.CUSTOMER_ROWS_WITH_CENTROID),
    "select_columns": (jobs.select_columns, ref.SELECTED_CUSTOMER_COLUMNS),
    "drop_columns": (jobs.drop_columns, ref.LINES_WITHOUT_DROPPED_COLUMNS),
    "rename_columns": (jobs.rename_columns, ref.CENTROIDS_BY_CUSTOMER_ZIP),
    "drop_missing_key": (jobs.drop_missing_key, ref.LINES_WITH_REVIEW),
    "join_product_category": (jobs.join_product_category, ref.TRANSACTIONS_WITH_CATEGORY),
    "fill_missing": (jobs.fill_missing, ref.TRANSACTIONS_WITH_FILLED_CATEGORY),
    "join_sellers": (jobs.join_sellers, ref.TRANSACTIONS_WITH_SELLERS),
    "filter_months": (jobs.filter_months, ref.PEAK_MONTH_PRODUCT_SALES),
    "sort_by_time": (jobs.sort_by_time, ref.SALES_BY_TIME),
    "preview_rows": (jobs.preview_rows, ref.EARLIEST_TRANSACTIONS),
    "rfm_bins": (jobs.rfm_bins, ref.RFM_BINS),
    "rfm_rating": (jobs.rfm_rating, ref.RFM_RATING),
    "rfm_segment": (jobs.rfm_segment, ref.RFM_SEGMENT),
    "join_rfm_location": (jobs.join_rfm_location, ref.PLACES_WITH_SCORES),
    "semi_join_top_cities": (jobs.semi_join_top_cities, ref.TOP_CITY_SEGMENT_ROWS),
    "customer_hex_density": (jobs.customer_hex_density, ref.CUSTOMER_HEX_DENSITY),
    "profile_nulls": (jobs.profile_nulls, ref.PROFILE_NULLS),
    "profile_schema": (jobs.profile_schema, ref.PROFILE_SCHEMA),
    "profile_duplicates": (jobs.profile_duplicates, ref.PROFILE_DUPLICATES),
    "profile_keys": (jobs.profile_keys, ref.PROFILE_KEYS),
    "payment_installments_distribution": (jobs.payment_installments_distribution, ref.PAYMENT_INSTALLMENTS_DISTRIBUTION),
    "seller_state_flows": (jobs.seller_state_flows, ref.SELLER_STATE_FLOWS),
    "delivery_by_state": (jobs.delivery_by_state, ref.DELIVERY_BY_STATE),
    "review_answer_delay": (jobs.review_answer_delay, ref.REVIEW_ANSWER_DELAY),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, ref.REPEAT_PURCHASE_RATE),
    "category_review_scores": (jobs.category_review_scores, ref.CATEGORY_REVIEW_SCORES),
    "broken_references": (jobs.broken_references, ref.BROKEN_REFERENCES),
    "revenue_reconciliation": (jobs.revenue_reconciliation, ref.REVENUE_RECONCILIATION),
    "payment_mismatches": (jobs.payment_mismatches, ref.PAYMENT_MISMATCHES),
    "overdue_orders": (jobs.overdue_orders, ref.OVERDUE_ORDERS),
    "seller_response_by_state": (jobs.seller_response_by_state, ref.SELLER_RESPONSE_BY_STATE),
    "basket_size_distribution": (jobs.basket_size_distribution, ref.BASKET_SIZE_DISTRIBUTION),
    "city_names": (jobs.city_names, ref.CITY_NAMES),
    "category_affinity": (jobs.category_affinity, ref.CATEGORY_AFFINITY),
    "review_words": (jobs.review_words, ref.REVIEW_WORDS),
    "segment_migration": (jobs.segment_migration, ref.SEGMENT_MIGRATION),
    "free_shipping_cost": (jobs.free_shipping_cost, ref.FREE_SHIPPING_COST_2018),
    "freight_by_distance": (jobs.freight_by_distance, ref.FREIGHT_BY_DISTANCE),
    "sales_completeness": (jobs.sales_completeness, ref.SALES_COMPLETENESS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck(sf001), sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), sql))


@pytest.mark.parametrize("name", ["sales_mart", "customer_mart", "seller_mart", "product_sales", "seller_scorecard"])
def test_large_lookup_path_matches_reference(spark, sf001, name):
    """With every lookup too large to broadcast, shuffle joins give the same
    rows, and no table is joined more than once."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job, sql = CASES[name]
        df = job(spark, sf001)
        assert df._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 8
        assert_same_rows(rows_of_spark(df), rows_of_duck(duck(sf001), sql))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
