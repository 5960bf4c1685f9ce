"""Tests that exact queries match their reference SQL on realistic, edge-case and empty datasets."""

import pytest

from tests.support import assert_matches_sql
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.reports import sql as report_sql

ORDERED_QUERY_CASES = [
    (reports.top_customers, report_sql.TOP_CUSTOMERS),
    (reports.revenue_by_city, report_sql.REVENUE_BY_CITY),
    (reports.monthly_revenue, report_sql.MONTHLY_REVENUE),
    (reports.revenue_by_payment_method, report_sql.REVENUE_BY_PAYMENT_METHOD),
    (reports.revenue_by_category, report_sql.REVENUE_BY_CATEGORY),
    (reports.revenue_by_brand, report_sql.REVENUE_BY_BRAND),
    (reports.customer_demographics, report_sql.CUSTOMER_DEMOGRAPHICS),
    (reports.orders_by_year, report_sql.ORDERS_BY_YEAR),
    (reports.top_products, report_sql.TOP_PRODUCTS),
    (reports.revenue_by_state, report_sql.REVENUE_BY_STATE),
    (reports.city_revenue_share, report_sql.CITY_REVENUE_SHARE),
    (reports.revenue_by_product, report_sql.REVENUE_BY_PRODUCT),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    ORDERED_QUERY_CASES,
    ids=[query.__name__ for query, _ in ORDERED_QUERY_CASES],
)
def test_ordered_query_matches_reference_sql(spark, any_data, query, sql):
    assert_matches_sql(query(spark, any_data), any_data, sql, ordered=True)
