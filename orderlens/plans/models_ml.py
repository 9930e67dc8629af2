"""Learned and projected tables: a loss-line classifier and a seasonal sales forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.cleaning import clean_lines
from orderlens.schema import KEY_COLUMNS

CATEGORICAL = ["category", "sub_category", "region", "segment", "ship_mode"]
NUMERIC = ["discount", "quantity"]
SCORE_FROM = dt.date(2017, 1, 1)
SCORE_UNTIL = dt.date(2018, 1, 1)


def loss_features(clean: DataFrame) -> DataFrame:
    """Model inputs: numeric discount and quantity, the five descriptors, and the label."""
    return clean.select(
        *KEY_COLUMNS, "order_date",
        F.col("discount").cast("double").alias("discount"), F.col("quantity").cast("double").alias("quantity"),
        (F.col("profit") < 0).alias("is_loss"), (F.col("profit") < 0).cast("double").alias("label"),
    )


def loss_pipeline() -> Pipeline:
    """Logistic regression on one-hot descriptors, discount, and discount within each sub-category.

    The discount that turns a line into a loss differs by sub-category, so the model gets
    one discount slope per sub-category besides the shared one. Unseen labels at scoring
    time fall into an extra "unknown" slot instead of failing.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    discount_vec = VectorAssembler(inputCols=["discount"], outputCol="discount_vec")
    per_sub = Interaction(inputCols=["discount_vec", "sub_category_oh"], outputCol="discount_by_sub")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_oh" for c in CATEGORICAL], "discount_by_sub"], outputCol="features",
        handleInvalid="keep",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, discount_vec, per_sub, assembler, model])


def classify_losses(clean: DataFrame, score_from: dt.date = SCORE_FROM, score_until: dt.date = SCORE_UNTIL) -> DataFrame:
    """Train on lines ordered before ``score_from``; score lines in [score_from, score_until)."""
    data = loss_features(clean)
    train = data.where(F.col("order_date") < F.lit(score_from))
    scored = data.where((F.col("order_date") >= F.lit(score_from)) & (F.col("order_date") < F.lit(score_until)))
    fitted = loss_pipeline().fit(train)
    return fitted.transform(scored).select(
        *KEY_COLUMNS, "is_loss", vector_to_array("probability")[1].alias("loss_probability")
    )


def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Loss probability of each 2017 clean line, learned from the lines of 2014 to 2016."""
    return classify_losses(clean_lines(spark, folder))


def _newer_regions(monthly: DataFrame, full: DataFrame) -> DataFrame:
    """Month shares and projected year of the regions that have no complete year."""
    total = monthly.groupBy("year", "month").agg(F.sum("sales").alias("sales"))
    years = total.groupBy("year").agg(F.sum("sales").alias("year_sales"), F.count(F.lit(1)).alias("months")).where(F.col("months") == 12)
    usual = total.join(years, "year").groupBy("month").agg(F.avg(F.try_divide("sales", "year_sales")).alias("usual"))
    share = F.coalesce("usual", F.lit(1 / 12)).alias("share")  # even months while no year is complete

    first_of = F.make_date("year", "month", F.lit(1))
    regions = monthly.groupBy("region").agg(F.min(first_of).alias("since"), F.sum("sales").alias("sales")).join(full.select("region"), "region", "left_anti")
    until = monthly.agg(F.max(first_of)).scalar()
    open_months = regions.withColumn("until", until).select("region", "sales", F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("start"))
    projected = (
        open_months.select("region", "sales", F.month("start").alias("month")).join(usual, "month", "left").select("region", "sales", share)
        .groupBy("region").agg(F.greatest(F.lit(0.0), F.try_divide(F.first("sales"), F.sum("share"))).alias("year_forecast"))
    )
    calendar = projected.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return calendar.join(usual, "month", "left").select("region", "month", share, "year_forecast", F.lit(0).cast("bigint").alias("years"))


def seasonal_forecast(clean: DataFrame, horizon_year: int | None = None) -> DataFrame:
    """Next year's monthly sales per region: a linear trend of yearly totals times month shares.

    Per region, the yearly sales of the complete years are fitted with a straight line
    (``regr_slope`` / ``regr_intercept``) and projected one year ahead; each calendar
    month receives its mean share of the year's sales over the history. With one year
    of history the projection is that year's total. A region without a complete year gets
    the month shares of all regions together, and as its year the sales since its first
    month divided by the share of a year that those months usually bring; its
    ``history_years`` is 0. All steps are aggregates over the monthly table, which has one
    row per region and month.
    """
    monthly = clean.groupBy("region", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("sales").cast("double").alias("sales")
    )
    yearly = monthly.groupBy("region", "year").agg(F.sum("sales").alias("year_sales"), F.count(F.lit(1)).alias("months"))
    full = yearly.where(F.col("months") == 12)
    last_full = F.coalesce(full.agg(F.max("year")).scalar(), monthly.agg(F.max("year")).scalar())
    trend = full.groupBy("region").agg(
        F.regr_slope("year_sales", "year").alias("slope"), F.regr_intercept("year_sales", "year").alias("intercept"),
        F.avg("year_sales").alias("mean_year"), F.count(F.lit(1)).alias("years"),
    )
    shares = (
        monthly.join(full.select("region", "year", "year_sales"), ["region", "year"])
        .groupBy("region", "month")
        .agg(F.avg(F.try_divide(F.col("sales"), F.col("year_sales"))).alias("share"), F.count(F.lit(1)).alias("years_seen"))
    )
    target = F.lit(horizon_year) if horizon_year else last_full + 1
    projected = trend.select(
        "region", target.alias("forecast_year"), "years",
        F.greatest(
            F.lit(0.0),
            F.when(F.col("years") >= 2, F.col("intercept") + F.col("slope") * target).otherwise(F.col("mean_year")),
        ).alias("year_forecast"),
    )
    newer = _newer_regions(monthly, full).withColumn("forecast_year", target)
    return shares.join(projected, "region").unionByName(newer, allowMissingColumns=True).select(
        "region",
        F.make_date(F.col("forecast_year"), F.col("month"), F.lit(1)).alias("month_start"),
        (F.col("year_forecast") * F.col("share")).alias("forecast_sales"),
        F.col("share").alias("seasonal_share"),
        F.col("year_forecast").alias("year_forecast"),
        F.col("years").cast("bigint").alias("history_years"),
    )


def forecast_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of next year's monthly sales per region from the clean table's history."""
    return seasonal_forecast(clean_lines(spark, folder))
