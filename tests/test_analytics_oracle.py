"""Analytics, ERP reports and audits against their reference SQL."""

import pytest

from stellate.plans import analytics, analytics_sql as q, audit, erp_reports
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (analytics.order_price_at_date, q.ORDER_PRICE_AT_DATE_SQL),
    (analytics.customer_location_at_order, q.CUSTOMER_LOCATION_AT_ORDER_SQL),
    (analytics.current_customers, q.CURRENT_CUSTOMERS_SQL),
    (analytics.customers_as_of, q.CUSTOMERS_AS_OF_SQL),
    (analytics.daily_revenue_by_category, q.DAILY_REVENUE_BY_CATEGORY_SQL),
    (analytics.monthly_sales_by_payment_method, q.MONTHLY_SALES_BY_PAYMENT_METHOD_SQL),
    (analytics.customer_rfm, q.CUSTOMER_RFM_SQL),
    (analytics.first_order_cohort_retention, q.FIRST_ORDER_COHORT_RETENTION_SQL),
    (analytics.top_products_by_category, q.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (analytics.product_rating_vs_sales, q.PRODUCT_RATING_VS_SALES_SQL),
    (analytics.product_pair_affinity, q.PRODUCT_PAIR_AFFINITY_SQL),
    (analytics.customer_purchase_intervals, q.CUSTOMER_PURCHASE_INTERVALS_SQL),
    (analytics.product_stock_position, q.PRODUCT_STOCK_POSITION_SQL),
    (analytics.verified_reviews, q.VERIFIED_REVIEWS_SQL),
    (erp_reports.erp_sales_by_territory_month, q.ERP_SALES_BY_TERRITORY_MONTH_SQL),
    (erp_reports.erp_fulfilment_times, q.ERP_FULFILMENT_TIMES_SQL),
    (erp_reports.erp_order_total_reconciliation, q.ERP_ORDER_TOTAL_RECONCILIATION_SQL),
    (erp_reports.erp_product_margin, q.ERP_PRODUCT_MARGIN_SQL),
    (erp_reports.erp_top_customers_by_revenue, q.ERP_TOP_CUSTOMERS_BY_REVENUE_SQL),
    (erp_reports.erp_line_cost_at_order_time, q.ERP_LINE_COST_AT_ORDER_TIME_SQL),
    (erp_reports.erp_order_status_transitions, q.ERP_ORDER_STATUS_TRANSITIONS_SQL),
    (erp_reports.erp_customer_address_changes, q.ERP_CUSTOMER_ADDRESS_CHANGES_SQL),
    (audit.product_price_changes, q.PRODUCT_PRICE_CHANGES_SQL),
    (audit.price_change_impact, q.PRICE_CHANGE_IMPACT_SQL),
    (audit.orphan_references, q.ORPHAN_REFERENCES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql):
    root = data_dir("sf0.01")
    assert_same_rows(query(spark, root), duck(root), sql)
