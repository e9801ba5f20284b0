"""Retail datasets against their reference SQL at sf0.01."""

import pytest

from stellate.plans import retail, retail_sql
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    ("retail_customer_history", retail.retail_customer_history, retail_sql.CUSTOMER_HISTORY_SQL),
    ("retail_product_history", retail.retail_product_history, retail_sql.PRODUCT_HISTORY_SQL),
    ("retail_dim_date", retail.retail_dim_date, retail_sql.DIM_DATE_SQL),
    ("retail_dim_social_media", retail.retail_dim_social_media, retail_sql.DIM_SOCIAL_MEDIA_SQL),
    ("retail_social_enriched_load", retail.retail_social_enriched_load, retail_sql.SOCIAL_ENRICHED_SQL),
    ("retail_platform_sentiments", retail.retail_platform_sentiments, retail_sql.PLATFORM_SENTIMENTS_SQL),
    ("retail_review_summary", retail.retail_review_summary, retail_sql.REVIEW_SUMMARY_SQL),
    ("retail_web_traffic", retail.retail_web_traffic, retail_sql.WEB_TRAFFIC_SQL),
    ("retail_fact_sales", retail.retail_fact_sales, retail_sql.FACT_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck(root), sql)
