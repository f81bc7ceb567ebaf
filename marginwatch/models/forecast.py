"""Daily revenue per category, forecast for a coming period.

One Poisson regression on the logarithm of revenue is fitted over all categories: each has a
level of its own, and they share growth, weekday, season and the yearly sales day. Sharing keeps
these steady where a category sells only a few items a day.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.columns import money, r2
from marginwatch.models.training import Trained, save_model

#: The 364 days of whole weeks that a year takes, and how many of them are learnt from.
YEAR, YEARS = 364, 3


def daily_revenue(items: DataFrame, cutoff: dt.date, last: dt.date) -> DataFrame:
    """One row per category sold before ``cutoff`` and day from ``YEARS`` years before it to ``last``.

    Categories and days are few, so this table stays small however many items there are. NULL is a category.
    """
    first = cutoff - dt.timedelta(YEARS * YEAR)
    sums = items.where(F.col("order_date") <= F.lit(last)).groupBy("category", "order_date").agg(F.sum(money("sale_price")).alias("revenue"))
    sums = sums.persist()
    known = sums.where(F.col("order_date") < F.lit(cutoff)).select(F.col("category").alias("_category")).distinct()
    days = known.select("_category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_day"))
    same = F.col("_category").eqNullSafe(F.col("category")) & (F.col("_day") == F.col("order_date"))
    return days.join(sums, same, "left").select(
        F.col("_category").alias("category"), F.col("_day").alias("order_date"), F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")
    )


def with_calendar(days: DataFrame, cutoff: dt.date) -> DataFrame:
    """Adds the features of a day. The sales day is the fourth Thursday of November."""
    day = F.col("order_date")
    angle = F.dayofyear(day) * (2 * math.pi / 365.25)
    waves = {f"wave{k}{f.__name__}": f(angle * k) for k in (1, 2) for f in (F.sin, F.cos)}
    thursday = (F.month(day) == 11) & (F.dayofweek(day) == 5) & F.dayofmonth(day).between(22, 28)
    return days.withColumns(
        {
            "years": F.datediff(day, F.lit(cutoff)) / YEAR,
            "weekday": F.dayofweek(day) - 1,
            "sales_day": thursday.cast("double"),
            "key": F.to_json(F.struct("category")),  # tells NULL from any text
            **waves,
        }
    )


def train_revenue_forecast(items: DataFrame, folder: str, cutoff: dt.date, last: dt.date) -> Trained:
    """Fit on days before ``cutoff``, save the model with its error and that of repeating the value 364
    days earlier, and return forecast and actual revenue per category and day from ``cutoff`` to ``last``."""
    days = with_calendar(daily_revenue(items, cutoff, last), cutoff).persist()
    waves = [c for c in days.columns if c.startswith("wave")]
    stages = [
        StringIndexer(inputCol="key", outputCol="index", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["index", "weekday"], outputCols=["level", "day"]),
        VectorAssembler(inputCols=["level", "day", "years", "sales_day", *waves], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="revenue", predictionCol="forecast", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(days.where(F.col("order_date") < F.lit(cutoff)))
    ahead = model.transform(days.where(F.col("order_date") >= F.lit(cutoff)))
    earlier = days.select("key", F.date_add("order_date", YEAR).alias("order_date"), F.col("revenue").alias("repeated"))
    errors = ahead.join(earlier, ["key", "order_date"]).agg(
        *[F.sqrt(F.avg((F.col(c) - F.col("revenue")) ** 2)).alias(n) for c, n in (("forecast", "rmse"), ("repeated", "repeat_rmse"))]
    )
    metrics = errors.first().asDict()
    forecasts = ahead.select("category", "order_date", F.col("forecast").alias("forecast_revenue"), r2(money("revenue")).alias("actual_revenue"))
    return Trained(forecasts, save_model(model, metrics, folder), metrics)
