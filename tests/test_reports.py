"""Model, report and business-question tables against their reference SQL."""

import pytest

from orderlens.plans import business as B
from orderlens.plans import model as M
from orderlens.plans import reports as R
from tests.oracle import compare, duck

QUERIES = [
    (M.model_date_dimension, M.MODEL_DATE_DIMENSION_SQL),
    (M.model_monthly_active, M.MODEL_MONTHLY_ACTIVE_SQL),
    (M.model_avg_per_entity_month, M.MODEL_AVG_PER_ENTITY_MONTH_SQL),
    (M.model_activity_months, M.MODEL_ACTIVITY_MONTHS_SQL),
    (M.model_by_ship_date, M.MODEL_BY_SHIP_DATE_SQL),
    (R.report_executive, R.REPORT_EXECUTIVE_SQL),
    (R.report_customers, R.REPORT_CUSTOMERS_SQL),
    (R.report_products, R.REPORT_PRODUCTS_SQL),
    (R.report_regions, R.REPORT_REGIONS_SQL),
    (R.report_orders, R.REPORT_ORDERS_SQL),
    (B.biz_sales_profit_trend, B.BIZ_SALES_PROFIT_TREND_SQL),
    (B.biz_volume_vs_price, B.BIZ_VOLUME_VS_PRICE_SQL),
    (B.biz_segment_profit, B.BIZ_SEGMENT_PROFIT_SQL),
    (B.biz_repeat_customers, B.BIZ_REPEAT_CUSTOMERS_SQL),
    (B.biz_product_leaders, B.BIZ_PRODUCT_LEADERS_SQL),
    (B.biz_sku_consistency, B.BIZ_SKU_CONSISTENCY_SQL),
    (B.biz_region_ranking, B.BIZ_REGION_RANKING_SQL),
    (B.biz_geo_quality, B.BIZ_GEO_QUALITY_SQL),
    (B.biz_order_value_trend, B.BIZ_ORDER_VALUE_TREND_SQL),
    (B.biz_order_seasonality, B.BIZ_ORDER_SEASONALITY_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", QUERIES, ids=[f.__name__ for f, _ in QUERIES])
def test_report_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    ok, msg = compare(fn(spark, folder), duck(folder), sql)
    assert ok, msg
