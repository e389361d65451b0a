"""Daily trip metrics maintained while trip rows arrive in batches.

A streaming aggregation keeps per-day running totals in the state store (no
watermark: a trip of any old day still counts, and the state holds one row
per day).  In update mode each micro-batch emits only the days it changed;
they replace their own partitions of the result table, so a day is updated
in place and a replayed batch rewrites the same values.  Offsets and state
live in the checkpoint, so a restart neither loses nor double counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.functions.columns import whole_minutes
from tablepipes.plans.trips import TRIP_METRIC_COLUMNS
from tablepipes.sinks.writers import overwrite_partitions
from tablepipes.streaming.runner import run_until_caught_up
from tablepipes.tables import read_or_empty

METRICS_SCHEMA = ("total_amount double, total_trips bigint, total_driving_time bigint, "
                  "average_trip_time double, pickup_day date")
METRICS_SCHEMA_COLUMNS = [c.split()[0] for c in METRICS_SCHEMA.split(", ")]


def running_daily_totals(trip_stream: DataFrame) -> DataFrame:
    """Streaming per-day totals: revenue, trips and whole trip minutes."""
    staged = trip_stream.select(
        F.to_date("tpep_pickup_datetime").alias("pickup_day"), "total_amount",
        whole_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).alias("_minutes"))
    return staged.groupBy("pickup_day").agg(
        F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("total_trips"),
        F.sum("_minutes").cast("long").alias("total_driving_time"))


def upsert_days(updated: DataFrame, table_path: str) -> None:
    """Replace the rows of the days in ``updated``; other days stay."""
    rows = updated.withColumn("average_trip_time", F.col("total_driving_time") / F.col("total_trips"))
    overwrite_partitions(rows.select(*METRICS_SCHEMA_COLUMNS), table_path, ["pickup_day"])


def run_daily_trip_metrics(trip_stream: DataFrame, root: str) -> None:
    """Fold the trip rows available now into the daily table under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_days(batch, f"{root}/daily")

    run_until_caught_up(running_daily_totals(trip_stream), handle, f"{root}/checkpoint", output_mode="update")


def daily_table(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/daily", METRICS_SCHEMA).select(*TRIP_METRIC_COLUMNS)
