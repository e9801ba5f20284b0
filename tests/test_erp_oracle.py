"""ERP datasets against their reference SQL."""

import pytest

from stellate.plans import erp, erp_sql
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    ("erp_address_history", erp.erp_address_history, erp_sql.ADDRESS_HISTORY_SQL),
    ("erp_customer_history", erp.erp_customer_history, erp_sql.CUSTOMER_HISTORY_SQL),
    ("erp_product_history", erp.erp_product_history, erp_sql.PRODUCT_HISTORY_SQL),
    ("erp_product_model_history", erp.erp_product_model_history, erp_sql.PRODUCT_MODEL_HISTORY_SQL),
    ("erp_order_line_history", erp.erp_order_line_history, erp_sql.ORDER_LINE_HISTORY_SQL),
    ("erp_order_header_history", erp.erp_order_header_history, erp_sql.ORDER_HEADER_HISTORY_SQL),
    ("erp_dim_customers", erp.erp_dim_customers, erp_sql.DIM_CUSTOMERS_SQL),
    ("erp_dim_product", erp.erp_dim_product, erp_sql.DIM_PRODUCT_SQL),
    ("erp_dim_orders", erp.erp_dim_orders, erp_sql.DIM_ORDERS_SQL),
    ("erp_fact_sales", erp.erp_fact_sales, erp_sql.ERP_FACT_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_reference_sql(spark, name, query, sql):
    """The odd tables hold null keys, and extracts with several rows for one key."""
    root = data_dir("odd")
    assert_same_rows(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_holds_whole_rows_without_a_key(spark, scale):
    root = data_dir(scale)
    assert_same_rows(erp.erp_address_quarantine(spark, root), duck(root), erp_sql.ADDRESS_QUARANTINE_SQL)
