"""KPIs over the clean table against their reference SQL."""

import pytest

from orderlens.plans import kpis as K
from tests.oracle import compare, duck

QUERIES = [
    (K.kpi_core, K.KPI_CORE_SQL),
    (K.kpi_per_customer, K.KPI_PER_CUSTOMER_SQL),
    (K.kpi_per_order_product, K.KPI_PER_ORDER_PRODUCT_SQL),
    (K.kpi_top_customers, K.KPI_TOP_CUSTOMERS_SQL),
    (K.kpi_customer_lifetime_value, K.KPI_CUSTOMER_LIFETIME_VALUE_SQL),
    (K.kpi_top_bottom_products, K.KPI_TOP_BOTTOM_PRODUCTS_SQL),
    (K.kpi_pareto_share, K.KPI_PARETO_SHARE_SQL),
    (K.kpi_period_totals, K.KPI_PERIOD_TOTALS_SQL),
    (K.kpi_order_growth, K.KPI_ORDER_GROWTH_SQL),
    (K.kpi_seasonality, K.KPI_SEASONALITY_SQL),
    (K.kpi_late_shipments, K.KPI_LATE_SHIPMENTS_SQL),
    (K.kpi_ship_mode, K.KPI_SHIP_MODE_SQL),
    (K.kpi_discount_impact, K.KPI_DISCOUNT_IMPACT_SQL),
    (K.kpi_return_risk, K.KPI_RETURN_RISK_SQL),
    (K.kpi_contribution, K.KPI_CONTRIBUTION_SQL),
    (K.kpi_year_over_year, K.KPI_YEAR_OVER_YEAR_SQL),
    (K.kpi_product_totals, K.KPI_PRODUCT_TOTALS_SQL),
    (K.kpi_profitability_index, K.KPI_PROFITABILITY_INDEX_SQL),
    (K.kpi_shipping_days, K.KPI_SHIPPING_DAYS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", QUERIES, ids=[f.__name__ for f, _ in QUERIES])
def test_kpi_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    ok, msg = compare(fn(spark, folder), duck(folder), sql)
    assert ok, msg
