"""Laws the queries promise, checked on the larger test scale and on the odd-rows tables."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.plans import business, kpis
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def test_clean_ids_have_one_name(spark, folder):
    rows = {(r.stage, r.measure): r.findings for r in business.biz_sku_consistency(spark, folder).collect()}
    assert rows[("clean", "ids_with_several_names")] == 0
    assert len(rows) == 4


def test_contribution_adds_up_per_dimension(spark, folder):
    c = kpis.kpi_contribution(spark, folder)
    total = kpis.kpi_core(spark, folder).first().total_sales
    sums = {r.dimension: r.s for r in c.groupBy("dimension").agg(F.sum("sales").alias("s")).collect()}
    assert set(sums) == {"segment", "category", "sub_category"}
    assert all(v == total for v in sums.values())
    shares = c.groupBy("dimension").agg(F.sum("sales_share").alias("x")).collect()
    assert all(abs(r.x - 1.0) < 1e-9 for r in shares)


def test_period_totals_agree_across_grains(spark, folder):
    t = kpis.kpi_period_totals(spark, folder).groupBy("grain").agg(F.sum("lines").alias("n"), F.sum("sales").alias("s"))
    rows = t.collect()
    assert len({r.n for r in rows}) == 1 and len({r.s for r in rows}) == 1


def test_date_table_covers_whole_years_without_gaps(spark, folder):
    from orderlens.plans.model import model_date_dimension

    d = model_date_dimension(spark, folder)
    per_year = {r.year: r.n for r in d.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_year and all(n == (366 if y % 4 == 0 and (y % 100 != 0 or y % 400 == 0) else 365) for y, n in per_year.items())
    assert sorted(per_year) == list(range(min(per_year), max(per_year) + 1))
    assert d.where((F.col("day_of_week_num") < 1) | (F.col("day_of_week_num") > 7)).count() == 0
