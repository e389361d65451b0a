"""Customer change log maintained from a stream of whole snapshots.

A snapshot may arrive in several micro-batches.  Its rows are added to the
archive of snapshots that this job keeps; then the step from the snapshot
before it and the step to the one after it are logged anew from the archive.
All writes replace partitions keyed by the snapshot, so a batch replayed after
a failure leaves the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.plans.customers import CDC_COLUMNS, CUSTOMER_COLUMNS, diff_pair
from tablepipes.session import cut_lineage
from tablepipes.sinks.writers import overwrite_partitions
from tablepipes.streaming.runner import run_until_caught_up
from tablepipes.tables import read_or_empty

SNAPSHOT_SCHEMA = ("snapshot_no bigint, taken_at timestamp_ntz, SEQ bigint, FIRST string, LAST string, "
                   "AGE bigint, STATE string, ZIP string")
LOG_SCHEMA = ("SEQ bigint, FIRST string, LAST string, AGE bigint, STATE string, ZIP string, OPERATION string, "
              "DATA_CHANGE_DATETIME timestamp_ntz, snapshot_no bigint")


def log_snapshots(batch: DataFrame, archive_path: str, log_path: str) -> None:
    """Archive the rows of ``batch`` and log anew the steps to and from their snapshots."""
    spark = batch.sparkSession
    numbers = sorted(r[0] for r in batch.select("snapshot_no").distinct().collect())
    for k in numbers:
        archived = read_or_empty(spark, archive_path, SNAPSHOT_SCHEMA).filter(F.col("snapshot_no") == k)
        arrived = batch.filter(F.col("snapshot_no") == k).select(archived.columns)
        # Written out before the partition that it was partly read from is replaced.
        overwrite_partitions(cut_lineage(archived.unionByName(arrived).dropDuplicates(["SEQ"])),
                             archive_path, ["snapshot_no"])
    archive = read_or_empty(spark, archive_path, SNAPSHOT_SCHEMA)
    known = {r[0]: r[1] for r in archive.groupBy("snapshot_no").agg(F.max("taken_at")).collect()}
    for k in sorted({k for n in numbers for k in (n, n + 1)} & known.keys()):
        old, new = (archive.filter(F.col("snapshot_no") == n).select(*CUSTOMER_COLUMNS) for n in (k - 1, k))
        # A row without an operation marks the step, so that its partition is replaced even if nothing changed.
        changes = diff_pair(old, new, known[k])
        mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema])
        overwrite_partitions(changes.unionByName(mark).withColumn("snapshot_no", F.lit(k).cast("long")),
                             log_path, ["snapshot_no"])


def run_customer_cdc(snapshot_stream: DataFrame, root: str) -> None:
    """Process the snapshots available now; state (checkpoint, archive, log) lives under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log_snapshots(batch, f"{root}/archive", f"{root}/log")

    run_until_caught_up(snapshot_stream, handle, f"{root}/checkpoint")


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/log", LOG_SCHEMA).filter(F.col("OPERATION").isNotNull()).select(*CDC_COLUMNS)
