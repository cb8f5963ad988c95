"""Day-ahead forecasts of an area's mean load from its past loads, the calendar and the weather.

Every day is described relative to the area's mean load over the week before, so that small
and large areas, and loads before and after a change of level, are alike. Each area has a
linear model of its own, fitted by ridge regression: Spark sums the products of the features
over its training days, and only these few sums are solved for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The latest days of an area that are forecast, as a share of all its days.
TEST_SHARE = 5

#: Ridge penalty on every weight but the constant one.
PENALTY = 0.01

FEATURES = 8

_LARGEST = 1.7976931348623157e308


def day_features(daily: DataFrame) -> DataFrame:
    """Adds base, last_week and the feature array x to every area-day.

    Loads count only up to the day before, temperatures up to the day itself. A load that
    is missing on the wanted day counts as the week's mean, a temperature likewise.
    """
    days = Window.partitionBy("area_carga").orderBy(F.unix_date("data_referencia"))
    week, load, heat = days.rangeBetween(-7, -1), F.col("carga_media_mwmed"), F.col("temperatura_media_c")
    before = lambda c, n: F.max(c).over(days.rangeBetween(-n, -n))
    latest = F.last(load).over(days.rowsBetween(Window.unboundedPreceding, -1))
    known = daily.select(
        "area_carga",
        "data_referencia",
        "carga_media_mwmed",
        F.row_number().over(days).alias("day"),
        F.count("*").over(Window.partitionBy("area_carga")).alias("days"),
        F.coalesce(F.avg(load).over(week), latest).alias("base"),
        before(load, 1).alias("yesterday"),
        before(load, 7).alias("last_week"),
        (heat - F.avg(heat).over(week)).alias("warmer"),
        (heat - before(heat, 1)).alias("warming"),
    )
    change = lambda c: F.coalesce(F.try_divide(F.col(c), "base") - 1, F.lit(0.0))
    weekday = lambda n: (F.weekday("data_referencia") == n).cast("double")
    degrees = lambda c: F.coalesce(F.col(c) / 10, F.lit(0.0))
    x = F.array(F.lit(1.0), change("yesterday"), change("last_week"), degrees("warmer"), degrees("warming"), *map(weekday, (0, 5, 6)))
    return known.withColumn("x", x)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _ridge(products: pd.Series, targets: pd.Series) -> pd.Series:
    """Weights that fit the summed products of features with each other and with the target."""
    penalty = np.diag([1e-6] + [PENALTY] * (FEATURES - 1))
    return pd.Series([np.linalg.solve(np.reshape(p, (FEATURES, FEATURES)) + penalty, t) for p, t in zip(products, targets)])


def fit_models(described: DataFrame) -> DataFrame:
    """One row of weights per area, from described days (see :func:`day_features`)."""
    at = lambda i: F.get("x", F.lit(i))
    target = F.try_divide("carga_media_mwmed", "base") - 1
    usable = described.withColumn("y", target).where("y is not null")
    products = F.array(*[F.sum(at(min(i, j)) * at(max(i, j))) for i in range(FEATURES) for j in range(FEATURES)])
    sums = usable.groupBy("area_carga").agg(products.alias("products"), F.array(*[F.sum(at(i) * F.col("y")) for i in range(FEATURES)]).alias("targets"))
    return sums.select("area_carga", _ridge("products", "targets").alias("weights"))


def _forecast(weights: Column) -> Column:
    change = F.aggregate(F.zip_with("x", weights, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    forecast = F.col("base") * (1 + change)
    return F.when(F.abs(forecast) <= _LARGEST, forecast).otherwise(F.col("base"))


def forecast_daily_load(daily: DataFrame) -> DataFrame:
    """Forecasts for the latest fifth of each area's days (rounded down), beside actual and last week's loads.

    ``daily`` has one row per area and day with its mean load and mean temperature. Models
    learn from the earlier days. Areas with fewer than five days have no forecast; one
    whose loads don't allow a model is forecast by its mean over the week before.
    """
    described = day_features(daily)
    is_test = F.col("day") > F.col("days") - F.floor(F.col("days") / TEST_SHARE)
    models = fit_models(described.where(~is_test))
    return described.where(is_test).join(models, "area_carga", "left").select(
        "area_carga",
        "data_referencia",
        "carga_media_mwmed",
        F.col("last_week").alias("carga_semana_anterior_mwmed"),
        _forecast(F.col("weights")).alias("carga_prevista_mwmed"),
    )
