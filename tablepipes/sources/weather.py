"""Daily weather API responses: parallel daily arrays to one row per day.

A response body holds an object ``daily`` of equally long arrays; position i
of each array describes one day.  The arrays are zipped and exploded on the
JVM (``from_json`` + ``inline(arrays_zip)``), so responses of any number are
handled in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_MEASURES = ["temperature_2m_mean", "wind_speed_10m_max", "precipitation_hours", "sunshine_duration"]
_BODY_SCHEMA = ("struct<daily: struct<time: array<string>, " +
                ", ".join(f"{m}: array<double>" for m in DAILY_MEASURES) + ">>")


def weather_daily_rows(responses: DataFrame) -> DataFrame:
    """One row per successful response and array position, with ``fetch_id`` and ``fetched_at``."""
    ok = responses.filter(F.col("http_status") == 200)
    daily = ok.select("fetch_id", "fetched_at", F.from_json("body", _BODY_SCHEMA).alias("b")) \
        .select("fetch_id", "fetched_at", "b.daily.*")
    zipped = daily.select("fetch_id", "fetched_at",
                          F.inline(F.arrays_zip(F.col("time"), *[F.col(m) for m in DAILY_MEASURES])))
    return zipped.select("fetch_id", "fetched_at", "time", *DAILY_MEASURES)
