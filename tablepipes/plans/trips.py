"""Taxi trip jobs: daily and per-zone metrics, file profiles and quality counts, weather join.

Trip minutes are cut to whole minutes per trip (truncated toward zero) before
any sum or mean.  Every aggregate is algebraic and combined map-side, so the
busy pickup zone that carries a large share of trips does not concentrate
work in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.functions.columns import round_sig_figs, whole_minutes
from tablepipes.session import scratch_path
from tablepipes.sinks.writers import (
    EXPORT_TIMESTAMP,
    JdbcTarget,
    register_external_table,
    stored_table,
    timestamped_path,
    write_csv,
    write_parquet,
)
from tablepipes.sources.weather import weather_daily_rows
from tablepipes.tables import read_table

TRIP_METRIC_COLUMNS = ["pickup_day", "total_amount", "total_trips", "total_driving_time", "average_trip_time"]
WEATHER_COLUMNS = ["time", "date", "temperature_celsius", "wind_speed", "hours_precipitation", "hours_sunshine"]


def _trip_minutes() -> F.Column:
    return whole_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))


def _metrics(grouped) -> DataFrame:
    return grouped.agg(
        F.sum("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("_minutes").cast("long").alias("total_driving_time"))


def daily_metrics(trips: DataFrame, *by: str) -> DataFrame:
    """Per pickup day (and columns ``by``): revenue, trips, total and mean whole trip minutes; nothing filtered."""
    staged = trips.select(*by, F.to_date("tpep_pickup_datetime").alias("pickup_day"), "total_amount",
                          _trip_minutes().alias("_minutes"))
    out = _metrics(staged.groupBy(*by, "pickup_day"))
    return out.withColumn("average_trip_time", F.col("total_driving_time") / F.col("total_trips")) \
        .select(*by, *TRIP_METRIC_COLUMNS)


def zone_daily_metrics(trips: DataFrame) -> DataFrame:
    """Per pickup zone and day: trips, revenue, total and mean whole trip minutes."""
    staged = trips.select("PULocationID", F.to_date("tpep_pickup_datetime").alias("pickup_day"),
                          "total_amount", _trip_minutes().alias("_minutes"))
    out = _metrics(staged.groupBy("PULocationID", "pickup_day"))
    return out.select("PULocationID", "pickup_day", "total_trips", "total_amount", "total_driving_time",
                      (F.col("total_driving_time") / F.col("total_trips")).alias("average_trip_time"))


def busiest_zone_share(trips: DataFrame) -> DataFrame:
    """Per pickup day: trips, the busiest pickup zone (smallest id on ties), its trips and share.

    Trips are counted per (day, zone) first, so a zone holding a large share
    of all trips is combined map-side; the day's winner is a ``max_by``.
    """
    per_zone = trips.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_day"), "PULocationID") \
        .agg(F.count(F.lit(1)).alias("_n"))
    daily = per_zone.groupBy("pickup_day").agg(
        F.sum("_n").cast("long").alias("total_trips"),
        F.max_by(F.struct(F.col("_n"), F.col("PULocationID")),
                 F.struct(F.col("_n"), -F.col("PULocationID"))).alias("_top"))
    return daily.select("pickup_day", "total_trips", F.col("_top.PULocationID").alias("busiest_zone"),
                        F.col("_top._n").alias("busiest_zone_trips"),
                        (F.col("_top._n") / F.col("total_trips")).alias("busiest_zone_share"))


def _file_month() -> F.Column:
    return F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)


def _outside_month() -> F.Column:
    return F.date_format("tpep_pickup_datetime", "yyyy-MM") != _file_month()


def file_profile(trips: DataFrame) -> DataFrame:
    """Per monthly file: rows, first and last pickup, rows whose pickup is outside the file's month."""
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.count_if(_outside_month()).alias("outside_month_rows"))


def quality_report(trips: DataFrame) -> DataFrame:
    """Per monthly file: counts of suspect rows, and rows repeating an earlier identical row.

    Exact repeats are found by grouping on every column (nulls equal), which
    collapses copies map-side; the other counts are weighted by the copies.
    """
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    n = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    return copies.groupBy("source_file").agg(
        F.sum(n).cast("long").alias("row_count"),
        weighted(dropoff < pickup).alias("negative_duration"),
        weighted(dropoff == pickup).alias("zero_duration"),
        weighted(F.col("passenger_count").isNull()).alias("missing_passengers"),
        weighted(F.col("total_amount") < 0).alias("negative_total"),
        weighted(_outside_month()).alias("outside_month"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"))


def trip_minute_quantiles(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per pickup day: exact trip count and approximate p50/p90 of whole trip minutes."""
    staged = trips.select(F.to_date("tpep_pickup_datetime").alias("pickup_day"),
                          _trip_minutes().cast("double").alias("_minutes"))
    q = staged.groupBy("pickup_day").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.percentile_approx("_minutes", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("pickup_day", "total_trips", F.col("_q")[0].alias("p50_minutes"),
                    F.col("_q")[1].alias("p90_minutes"))


def normalize_weather_rows(daily_rows: DataFrame) -> DataFrame:
    """One row per day: the latest fetch wins as a whole; renamed measures; sunshine in hours (3 s.f.)."""
    fields = ["fetched_at", "temperature_2m_mean", "wind_speed_10m_max", "precipitation_hours",
              "sunshine_duration"]
    latest = daily_rows.groupBy("time").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "fetch_id")).alias("w"))
    return latest.select(
        "time", F.to_date("time").alias("date"),
        F.col("w.temperature_2m_mean").alias("temperature_celsius"),
        F.col("w.wind_speed_10m_max").alias("wind_speed"),
        F.col("w.precipitation_hours").alias("hours_precipitation"),
        round_sig_figs(F.col("w.sunshine_duration") / F.lit(3600.0), 3).alias("hours_sunshine"))


def fetch_failures(responses: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Responses whose HTTP status is not 200, with the days they asked for and how many stay uncovered.

    A requested day is uncovered when no successful response has a row for
    it.  Each failed request's range is expanded to days and matched to the
    covered days (one row per calendar day) with a left join; a reversed or
    unreadable range requests no days.
    """
    failed = responses.filter(~F.col("http_status").eqNullSafe(F.lit(200)))
    days = failed.select("fetch_id", "fetched_at", "http_status", "start_date", "end_date",
                         F.explode(F.when(F.to_date("start_date") <= F.to_date("end_date"),
                                          F.sequence(F.to_date("start_date"), F.to_date("end_date"))))
                         .alias("_day"))
    covered = daily_rows.select(F.to_date("time").alias("_day")).distinct().withColumn("_covered", F.lit(True))
    flagged = days.join(covered, "_day", "left")
    counted = flagged.groupBy("fetch_id", "fetched_at", "http_status", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("requested_days"), F.count_if(F.col("_covered").isNull()).alias("uncovered_days"))
    unreadable = failed.join(counted.select("fetch_id"), "fetch_id", "left_anti").select(
        "fetch_id", "fetched_at", "http_status", "start_date", "end_date",
        F.lit(0).cast("long").alias("requested_days"), F.lit(0).cast("long").alias("uncovered_days"))
    return counted.unionByName(unreadable)


def metrics_with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join of daily metrics to the day's weather; the weather date key is dropped.

    Both sides hold one row per calendar day.  The join is left to the
    planner: adaptive execution broadcasts the side whose measured size is
    below the broadcast threshold, and shuffles otherwise.
    """
    joined = daily.join(weather, daily["pickup_day"] == weather["date"], "left")
    return joined.select(*[daily[c] for c in TRIP_METRIC_COLUMNS],
                         *[weather[c] for c in WEATHER_COLUMNS if c != "date"])


def export_metrics_with_weather(result: DataFrame, csv_template: str, parquet_path: str,
                                table: str, now: dt.datetime | None = None) -> str:
    """Write the newest-first CSV under a path holding the export time, Parquet, and the catalog table.

    Returns the CSV folder written.  Older timestamped exports are left in place.
    """
    ordered = result.orderBy(F.col("pickup_day").desc())
    csv_path = timestamped_path(csv_template, now)
    write_csv(ordered.coalesce(1), csv_path, mode="errorifexists")
    write_parquet(ordered, parquet_path)
    register_external_table(result.sparkSession, table, parquet_path)
    return csv_path


# ------------------------------------------------------------------ job functions

def trip_zone_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_zone_share(read_table(spark, folder, "trips"))


def daily_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return daily_metrics(read_table(spark, folder, "trips"))


def zone_daily_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_metrics(read_table(spark, folder, "trips"))


def trip_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return file_profile(read_table(spark, folder, "trips"))


def trip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(read_table(spark, folder, "trips"))


def approx_trip_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return trip_minute_quantiles(read_table(spark, folder, "trips"))


def weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    return weather_daily_rows(read_table(spark, folder, "weather_responses"))


def weather_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed weather fetches and the days they leave without weather."""
    responses = read_table(spark, folder, "weather_responses")
    return fetch_failures(responses, weather_daily_rows(responses))


def normalize_weather(spark: SparkSession, folder: str, table: JdbcTarget | str = "daily_weather") -> DataFrame:
    """One row of weather per day, kept as a table."""
    return stored_table(normalize_weather_rows(weather_rows(spark, folder)), table)


def daily_metrics_with_weather(spark: SparkSession, folder: str, export_root: str | None = None) -> DataFrame:
    """The trips job end to end: metrics, weather join, timestamped CSV, Parquet and catalog table.

    Returns the exported rows as read back from the Parquet export.
    """
    root = export_root or scratch_path(spark, "daily_metrics_with_weather")
    result = metrics_with_weather(daily_trip_metrics(spark, folder), normalize_weather_rows(weather_rows(spark, folder)))
    parquet_path = f"{root}/parquet"
    export_metrics_with_weather(result, f"{root}/csv/taxi_metrics_with_weather_{EXPORT_TIMESTAMP}",
                                parquet_path, "taxi_metrics_with_weather")
    return spark.read.parquet(parquet_path)
