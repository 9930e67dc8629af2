"""Verification, slices and approximate queries."""

import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.plans import approx as P
from orderlens.plans import customers
from orderlens.plans.cleaning import clean_build_for
from tests.oracle import compare, duck

QUERIES = [
    (customers.kpi_customer_segments_migration, customers.KPI_CUSTOMER_SEGMENTS_MIGRATION_SQL),
    (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    (customers.basket_product_pairs, customers.BASKET_PRODUCT_PAIRS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("fn,sql", QUERIES, ids=[f.__name__ for f, _ in QUERIES])
def test_matches_reference_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    ok, msg = compare(fn(spark, folder), duck(folder), sql)
    assert ok, msg


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    from orderlens.plans.model import model_monthly_active

    est = P.approx_monthly_distinct(spark, folder)
    exact = model_monthly_active(spark, folder).select("month_start", "customers", "products")
    rows = est.join(exact, "month_start", "full").collect()
    assert rows
    for r in rows:
        assert r.customers is not None and r.customers_est is not None
        assert abs(r.customers_est - r.customers) <= 0.05 * r.customers
        assert abs(r.products_est - r.products) <= 0.05 * r.products


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_quantiles_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    q = {r.ship_mode: r for r in P.approx_ship_day_quantiles(spark, folder).collect()}
    clean = clean_build_for(spark, folder).clean
    days = clean.select("ship_mode", F.datediff("ship_date", "order_date").alias("d")).collect()
    by_mode = {}
    for r in days:
        by_mode.setdefault(r.ship_mode, []).append(r.d)
    assert set(by_mode) == set(q)
    for mode, values in by_mode.items():
        n = len(values)
        assert q[mode].lines == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[mode][name]
            assert v in values
            assert sum(x <= v for x in values) >= (p - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.01) * n
