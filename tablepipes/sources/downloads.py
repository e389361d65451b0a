"""Monthly extract files fetched into a shared folder, one task per month.

The month list is built on Spark (``sequence`` of month starts), spread over
tasks, and each task copies its month's file from ``url_template`` to
``dest`` through a temporary name, so a retried task never leaves half a
file.  A month that cannot be fetched is reported with its error instead of
failing the job; the fetched files are then read as one table with
:func:`tablepipes.sources.files.read_parquet_files`.
"""

from __future__ import annotations

import datetime as dt
import shutil
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "month string, url string, path string, bytes long, error string"


def months_between(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month from ``start``'s month to ``end``'s month, as ``yyyy-MM`` text."""
    first = dt.date(start.year, start.month, 1)
    last = dt.date(end.year, end.month, 1)
    seq = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(seq).alias("_start")) \
        .select(F.date_format("_start", "yyyy-MM").alias("month"))


def _copy(url: str, target: str, timeout: float) -> int:
    from pyarrow import fs as pafs
    filesystem, path = pafs.FileSystem.from_uri(target)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    staging = f"{parent}/.{uuid.uuid4().hex}.part"
    with urllib.request.urlopen(url, timeout=timeout) as response, filesystem.open_output_stream(staging) as out:
        shutil.copyfileobj(response, out, length=1 << 20)
    size = filesystem.get_file_info(staging).size
    filesystem.move(staging, path)
    return size


def fetch_monthly_files(spark: SparkSession, url_template: str, start: dt.date, end: dt.date, dest: str,
                        file_name: str = "{yyyy}-{mm}.parquet", timeout: float = 300.0) -> DataFrame:
    """Fetch ``url_template`` (with ``{yyyy}`` and ``{mm}``) for every month into ``dest``.

    Returns one row per month: the URL, the written path and size, or the
    error that kept it from being fetched.  ``dest`` must be a URI every
    executor can write (``hdfs://``, ``s3://``, or a local path in local mode).
    """
    months = months_between(spark, start, end)
    months = months.repartition(max(1, min(64, int(spark.conf.get("spark.sql.shuffle.partitions")))), "month")
    dest = dest.rstrip("/")
    if "://" not in dest:
        dest = "file://" + dest

    def fetch(batches):
        for batch in batches:
            rows = []
            for month in batch["month"]:
                parts = {"yyyy": month[:4], "mm": month[5:7]}
                url = url_template.format(**parts)
                target = f"{dest}/{file_name.format(**parts)}"
                try:
                    rows.append((month, url, target, _copy(url, target, timeout), None))
                except Exception as exc:
                    rows.append((month, url, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["month", "url", "path", "bytes", "error"]).astype(
                {"bytes": "Int64"})

    return months.mapInPandas(fetch, FETCH_SCHEMA)
