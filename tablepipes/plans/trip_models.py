"""What explains trips: their price by distance and duration, and their number by weather."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.plans.trips import daily_metrics, metrics_with_weather, normalize_weather_rows, weather_rows
from tablepipes.tables import read_table

MEASURES = ["temperature_celsius", "wind_speed", "hours_precipitation", "hours_sunshine"]


def price_audit(trips: DataFrame) -> DataFrame:
    """Per pickup zone: what trips cost, and what the usual price per mile and minute would give.

    The usual price is the least-squares fit over all trips with a positive
    amount, distance and duration.  One aggregation gives the nine means and
    covariances it needs; only these numbers reach the driver.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 60e6
    priced = trips.select("PULocationID", F.col("total_amount").alias("y"), F.col("trip_distance").alias("d"),
                          minutes.alias("m")).filter("y > 0 AND d > 0 AND m > 0")
    fit = priced.agg(*[F.avg(c).alias(c) for c in "ydm"],
                     *[F.covar_pop(a, b).alias(a + b) for a, b in ("dd", "dm", "mm", "dy", "my")]).first()
    if fit["y"] is None:
        slopes, base = (0.0, 0.0), 0.0
    else:
        slopes = np.linalg.lstsq([[fit["dd"], fit["dm"]], [fit["dm"], fit["mm"]]], [fit["dy"], fit["my"]])[0].tolist()
        base = fit["y"] - slopes[0] * fit["d"] - slopes[1] * fit["m"]
    expected = F.lit(base) + F.lit(slopes[0]) * F.col("d") + F.lit(slopes[1]) * F.col("m")
    return priced.withColumn("_expected", expected).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("y").alias("actual_amount"), F.sum("_expected").alias("expected_amount"),
        F.avg(F.abs(F.col("y") - F.col("_expected"))).alias("mean_error"))


def weather_effects(daily: DataFrame) -> DataFrame:
    """One row per weather measure: its correlation with trips and revenue, and the trips one more unit brings."""
    def varies(x: Column) -> Column:
        return F.min(x) < F.max(x)

    rows = []
    for name in MEASURES:
        x = F.col(name)
        trips, revenue = [F.when(x.isNotNull(), F.col(c).cast("double")) for c in ("total_trips", "total_amount")]
        rows.append(F.struct(
            F.lit(name).alias("measure"), F.count(x).alias("days"),
            *[F.when(varies(x) & varies(y), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias(label)
              for y, label in ((trips, "trips_correlation"), (revenue, "revenue_correlation"))],
            F.when(varies(x), F.try_divide(F.covar_pop(x, trips), F.var_pop(x))).alias("trips_per_unit")))
    return daily.agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def trip_price_audit_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """What each pickup zone charges, compared with the usual price of such trips."""
    return price_audit(read_table(spark, folder, "trips"))


def weather_effect_on_trips(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly daily trips and revenue move with the weather."""
    weather = normalize_weather_rows(weather_rows(spark, folder))
    return weather_effects(metrics_with_weather(daily_metrics(read_table(spark, folder, "trips")), weather))
