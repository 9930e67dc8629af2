"""The loss classifier's held-out quality and the forecast's consistency."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans.models_ml import forecast_monthly_sales, loss_line_classifier
from orderlens.plans.cleaning import clean_lines


def auc(pairs):
    """Area under the ROC curve by ranking (ties count half)."""
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    if not pos or not neg:
        return None
    ranked = sorted(pairs, key=lambda t: t[0])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_classifier_scores_2017_with_auc_above_08(spark, request, which):
    folder = request.getfixturevalue(which)
    scored = loss_line_classifier(spark, folder)
    rows = scored.select("loss_probability", "is_loss").collect()
    expected = clean_lines(spark, folder).where(F.year("order_date") == 2017).count()
    assert len(rows) == expected
    assert all(0.0 <= r.loss_probability <= 1.0 for r in rows)
    assert auc([(r.loss_probability, r.is_loss) for r in rows]) >= 0.8


def test_forecast_covers_next_year_per_region(spark, small_dir):
    f = forecast_monthly_sales(spark, small_dir)
    rows = f.collect()
    assert rows
    years = {r.month_start.year for r in rows}
    assert len(years) == 1
    for region in {r.region for r in rows}:
        mine = [r for r in rows if r.region == region]
        assert len({r.month_start for r in mine}) == len(mine) <= 12
        assert all(r.forecast_sales >= 0 for r in mine)
        assert abs(sum(r.seasonal_share for r in mine) - 1.0) < 0.2


def test_forecast_beats_last_year_on_held_out_year(spark):
    """Fit on 2014-2016, forecast 2017, and compare with 2017 as it happened."""
    import os

    from tests.conftest import data_dir
    from orderlens.plans.models_ml import seasonal_forecast

    clean = clean_lines(spark, os.path.join(data_dir(), "sf0.01"))
    forecast = seasonal_forecast(clean.where(F.col("order_date") < "2017-01-01"))
    actual = clean.where(F.year("order_date") == 2017).groupBy(
        "region", F.trunc("order_date", "month").alias("month_start")
    ).agg(F.sum("sales").cast("double").alias("actual"))
    last_year = clean.where(F.year("order_date") == 2016).groupBy(
        "region", F.month("order_date").alias("m")
    ).agg(F.sum("sales").cast("double").alias("last"))
    j = forecast.join(actual, ["region", "month_start"]).withColumn("m", F.month("month_start")).join(last_year, ["region", "m"])
    err = j.agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("actual")) / F.col("actual")).alias("model"),
        F.avg(F.abs(F.col("last") - F.col("actual")) / F.col("actual")).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert err.n >= 40
    assert err.model < err.naive


def test_forecast_of_a_region_without_a_full_year(spark):
    """North sells 100 a month for two years; South opens in March of the second and sells 50."""
    import datetime as dt

    from orderlens.plans.models_ml import seasonal_forecast

    lines = [("North", dt.date(y, m, 5), 100.0) for y in (2015, 2016) for m in range(1, 13)]
    lines += [("South", dt.date(2016, m, 9), 50.0) for m in range(3, 13)]
    rows = seasonal_forecast(spark.createDataFrame(lines, "region string, order_date date, sales double")).collect()
    south = [r for r in rows if r.region == "South"]
    assert sorted(r.month_start for r in south) == [dt.date(2017, m, 1) for m in range(1, 13)]
    assert {r.history_years for r in south} == {0}
    assert abs(sum(r.forecast_sales for r in south) - 600) < 30
    assert len(rows) == 24

    alone = seasonal_forecast(spark.createDataFrame(lines[24:], "region string, order_date date, sales double")).collect()
    assert len(alone) == 12 and all(abs(r.forecast_sales - 50) < 1e-6 for r in alone)


def test_forecast_covers_every_region(spark, small_dir):
    regions = {r.region for r in clean_lines(spark, small_dir).select("region").distinct().collect()}
    assert {r.region for r in forecast_monthly_sales(spark, small_dir).collect()} == regions
