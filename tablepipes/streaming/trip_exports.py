"""A new export of the daily trip metrics for every trip file that lands.

Each file's trips are read once and kept as totals per day.  An export sums
the totals of all files received so far, joins the weather as it is then
known, and gets its own folder that no later file touches; the catalog table
points to the newest one.  Totals and exports are keyed by batch and file, and
the export time is stored with the totals, so a batch that is run again after
a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.plans.trips import (
    TRIP_METRIC_COLUMNS,
    WEATHER_COLUMNS,
    daily_metrics,
    metrics_with_weather,
    normalize_weather_rows,
)
from tablepipes.session import cut_lineage
from tablepipes.sinks.writers import (
    export_timestamp,
    overwrite_partitions,
    register_external_table,
    write_csv,
    write_parquet,
)
from tablepipes.sources.weather import weather_daily_rows
from tablepipes.streaming.runner import run_until_caught_up
from tablepipes.tables import read_or_empty

TOTALS_SCHEMA = ("exported_at bigint, source_file string, pickup_day date, total_amount double, total_trips bigint, "
                 "total_driving_time bigint, batch_id bigint")
EXPORT_SCHEMA = ("pickup_day date, total_amount double, total_trips bigint, total_driving_time bigint, "
                 "average_trip_time double, time string, temperature_celsius double, wind_speed double, "
                 "hours_precipitation double, hours_sunshine double, source_file string")


def _store_totals(trips: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Add the batch's totals per file and day; returns those of all files so far."""
    spark = trips.sparkSession
    stored = read_or_empty(spark, path, TOTALS_SCHEMA)
    earlier_try = stored.filter(F.col("batch_id") == batch_id).select("exported_at").first()
    exported_at = earlier_try.exported_at if earlier_try else int(export_timestamp())
    totals = daily_metrics(trips, "source_file").drop("average_trip_time") \
        .withColumns({"exported_at": F.lit(exported_at), "batch_id": F.lit(batch_id).cast("long")})
    overwrite_partitions(totals.select(*[c.split()[0] for c in TOTALS_SCHEMA.split(", ")]), path, ["batch_id"])
    return read_or_empty(spark, path, TOTALS_SCHEMA).filter(F.col("batch_id") <= batch_id)


def _metrics_so_far(totals: DataFrame) -> DataFrame:
    days = totals.groupBy("pickup_day").agg(*[F.sum(c).alias(c) for c in TRIP_METRIC_COLUMNS[1:4]])
    return days.withColumn("average_trip_time", F.col("total_driving_time") / F.col("total_trips"))


def run_trip_exports(trip_stream: DataFrame, weather_responses: Callable[[], DataFrame], root: str,
                     table: str = "taxi_metrics_with_weather", weather_table: str = "daily_weather") -> None:
    """Export the daily metrics once for each trip file that has landed since the last call.

    ``trip_stream`` has a column ``source_file``; a file may arrive in several
    parts if no other file comes between them.  For every batch the responses
    are read anew and ``weather_table`` is refreshed.  Each export is written
    as CSV, newest day first, to a folder with the export time in its name
    (``root/csv``), and as Parquet to ``root/exports``, where ``table`` points
    to the newest.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = cut_lineage(_store_totals(batch, batch_id, f"{root}/totals"))
        weather_path = f"{root}/weather/batch_{batch_id}"
        write_parquet(normalize_weather_rows(weather_daily_rows(weather_responses())), weather_path)
        register_external_table(spark, weather_table, weather_path)
        weather = spark.read.parquet(weather_path)
        landed = totals.filter(F.col("batch_id") == batch_id).select("source_file", "exported_at").distinct()
        for nth, (name, exported_at) in enumerate(landed.orderBy("source_file").collect()):
            received = totals.filter((F.col("batch_id") < batch_id) | (F.col("source_file") <= name))
            export = metrics_with_weather(_metrics_so_far(received), weather).orderBy(F.col("pickup_day").desc())
            write_csv(export.coalesce(1), f"{root}/csv/{table}_{exported_at + nth}")
            path = f"{root}/exports/source_file={quote(name, safe='')}"
            write_parquet(export, path)
            register_external_table(spark, table, path)

    run_until_caught_up(trip_stream, handle, f"{root}/checkpoint")


def export_history(spark: SparkSession, root: str) -> DataFrame:
    """All exports together; ``source_file`` names the file whose arrival caused each."""
    return read_or_empty(spark, f"{root}/exports", EXPORT_SCHEMA) \
        .select("source_file", *TRIP_METRIC_COLUMNS, *[c for c in WEATHER_COLUMNS if c != "date"])
