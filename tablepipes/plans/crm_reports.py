"""CRM report snapshots: lead counts per status and how leads move between statuses.

Each CRM export lands as a numbered snapshot of the lead report.  Statuses
compare exactly (case and spaces matter) and a missing status is a group of
its own.  Snapshot ``k`` is compared with snapshot ``k - 1``; a snapshot's
rows are shifted by one number and stacked with the next snapshot's, so a
single aggregation gives both sides without a null-safe join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.session import scratch_path
from tablepipes.sinks.writers import JdbcTarget, read_table_at, replace_table, write_jsonl
from tablepipes.tables import read_table

# Report columns as the CRM API names them.
REPORT_COLUMNS = ["ID", "COMPANY", "LEAD_SOURCE", "STATUS", "CREATED_DATE"]


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_snapshots")


def latest_snapshot_no(reports: DataFrame) -> int | None:
    """The largest snapshot number (one scalar to the driver)."""
    return reports.agg(F.max("snapshot_no")).first()[0]


def status_count_delta(reports: DataFrame, snap: int | None = None) -> DataFrame:
    """Per status of snapshot ``snap``: non-null count and change since ``snap - 1``.

    ``DELTA`` is null for a status absent from the previous snapshot and for
    the null status; when the previous snapshot does not exist at all it is 0.
    """
    if snap is None:
        snap = latest_snapshot_no(reports) or 0  # without any snapshot the result is empty
    prev = snap - 1
    pair = reports.filter(F.col("snapshot_no").isin(snap, prev))
    prev_exists = reports.filter(F.col("snapshot_no") == prev).limit(1).count() > 0
    is_now, is_prev = F.col("snapshot_no") == snap, F.col("snapshot_no") == prev
    grouped = pair.groupBy("STATUS").agg(
        F.count_if(is_now & F.col("STATUS").isNotNull()).alias("STATUS_COUNT"),
        F.count_if(is_now).alias("_now_rows"),
        F.count_if(is_prev).alias("_prev_rows"))
    if prev_exists:
        delta = F.when(F.col("_prev_rows") > 0, F.col("STATUS_COUNT") - F.col("_prev_rows"))
    else:
        delta = F.lit(0).cast("long")
    delta = F.when(F.col("STATUS").isNotNull(), delta)
    return grouped.filter(F.col("_now_rows") > 0) \
        .select("STATUS", "STATUS_COUNT", delta.cast("long").alias("DELTA"))


def counts_by_snapshot(reports: DataFrame) -> DataFrame:
    """For every snapshot and every status in it or the one before: both counts and the change.

    Counts are taken per (snapshot, status) first, so the stacking and the
    second aggregation only see one row per status and snapshot.
    """
    counts = reports.groupBy("snapshot_no", "STATUS").agg(F.count(F.lit(1)).alias("_n"))
    current = counts.select("snapshot_no", "STATUS", F.col("_n").alias("_now"), F.lit(0).cast("long").alias("_before"))
    shifted = counts.select((F.col("snapshot_no") + 1).alias("snapshot_no"), "STATUS",
                            F.lit(0).cast("long").alias("_now"), F.col("_n").alias("_before"))
    snapshots = counts.select("snapshot_no").distinct()
    both = current.unionByName(shifted).join(snapshots, "snapshot_no", "left_semi")
    summed = both.groupBy("snapshot_no", "STATUS").agg(F.sum("_now").alias("lead_count"),
                                                       F.sum("_before").alias("previous_count"))
    return summed.withColumn("delta", F.col("lead_count") - F.col("previous_count"))


def status_transitions(reports: DataFrame) -> DataFrame:
    """Leads (by ID) whose status in snapshot ``k`` differs, null-safely, from ``k - 1``.

    The two sides meet in an equi-join on (snapshot, ID); IDs are unique
    within a snapshot, so the join has no hot key.
    """
    now = reports.select("snapshot_no", "ID", F.col("STATUS").alias("to_status")).dropDuplicates()
    before = reports.select((F.col("snapshot_no") + 1).alias("snapshot_no"), "ID",
                            F.col("STATUS").alias("from_status")).dropDuplicates()
    moved = now.join(before, ["snapshot_no", "ID"]).filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("snapshot_no", "from_status", "to_status") \
        .agg(F.count_distinct("ID").alias("leads"))


def time_in_status(reports: DataFrame) -> DataFrame:
    """Per lead of the latest snapshot: since when, and for how many snapshots, it has had its status.

    The run ends at the first earlier snapshot that lacks the lead or shows
    another status; null equals null.  A lead has one row per snapshot, so
    the windows by lead stay small, as does the one that numbers snapshots.
    """
    newest_first = Window.orderBy(F.desc("snapshot_no"))
    snapshots = reports.groupBy("snapshot_no").agg(F.max("taken_at").alias("_taken")) \
        .select("snapshot_no", F.row_number().over(newest_first).alias("_age"), F.max("_taken").over(newest_first).alias("_latest"))
    lead = Window.partitionBy("ID").orderBy("_age")
    changed = ~F.col("STATUS").eqNullSafe(F.first("STATUS").over(lead))
    run = reports.join(F.broadcast(snapshots), "snapshot_no") \
        .withColumns({"_changed": changed, "_row": F.row_number().over(lead)}) \
        .withColumn("_over", F.max("_changed").over(lead)) \
        .filter((F.col("_age") == F.col("_row")) & ~F.col("_over"))
    now = F.struct("COMPANY", "LEAD_SOURCE", "STATUS")
    return run.groupBy("ID").agg(F.min_by(now, "_age").alias("_now"), F.min_by("taken_at", -F.col("_age")).alias("status_since"),
                                 F.count(F.lit(1)).alias("snapshots_in_status"), F.max("_latest").alias("_latest")) \
        .select("ID", "_now.*", "status_since", "snapshots_in_status",
                F.timestamp_diff("DAY", F.col("status_since"), F.col("_latest")).alias("days_in_status"))


# ------------------------------------------------------------------ job functions

def lead_status_count_delta(spark: SparkSession, folder: str, snap: int | None = None,
                            warehouse: JdbcTarget | str = "lead_status_counts",
                            export_root: str | None = None) -> DataFrame:
    """Status counts of one snapshot: replace the warehouse table, write a JSON Lines copy, return the table."""
    root = export_root or scratch_path(spark, "lead_status_counts")
    reports = read_reports(spark, folder).select("snapshot_no", *REPORT_COLUMNS)
    result = status_count_delta(reports, snap).orderBy(F.col("STATUS").desc())
    replace_table(result, warehouse, f"{root}/table" if isinstance(warehouse, str) else None)
    exported = read_table_at(spark, warehouse)
    write_jsonl(exported.orderBy(F.col("STATUS").desc()).coalesce(1), f"{root}/jsonl")
    return exported


def status_counts_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return counts_by_snapshot(read_reports(spark, folder))


def lead_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return status_transitions(read_reports(spark, folder))


def lead_status_aging(spark: SparkSession, folder: str) -> DataFrame:
    """How long each lead of the latest report has been in its current status."""
    return time_in_status(read_reports(spark, folder))
