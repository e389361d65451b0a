"""Customer change capture over full snapshots of a source table.

Snapshot ``k`` is compared with ``k-1`` by key: a key only in ``k`` is an
INSERT with its new row, only in ``k-1`` a DELETE with its old row, and in
both with any payload column different (null-safely) an UPDATE with its new
row.  All steps are computed in one full outer join of the table with itself
shifted by one snapshot, so the log for any number of snapshots costs one
shuffle on ``(key, snapshot)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablepipes.functions.columns import any_differs, ntz_literal
from tablepipes.session import scratch_path
from tablepipes.sinks.keyed_tables import merge_into_table
from tablepipes.sinks.writers import JdbcTarget, register_external_table, replace_table, write_parquet
from tablepipes.sources.snapshots import select_snapshot
from tablepipes.tables import read_or_empty, read_table

KEY = "SEQ"
PAYLOAD = ["FIRST", "LAST", "AGE", "STATE", "ZIP"]
CUSTOMER_COLUMNS = [KEY, *PAYLOAD]
CDC_COLUMNS = [*CUSTOMER_COLUMNS, "OPERATION", "DATA_CHANGE_DATETIME"]
CDC_SCHEMA = ("SEQ bigint, FIRST string, LAST string, AGE bigint, STATE string, ZIP string, OPERATION string, "
              "DATA_CHANGE_DATETIME timestamp_ntz")
CURRENT_SCHEMA = ("SEQ bigint, FIRST string, LAST string, AGE bigint, STATE string, ZIP string, "
                  "last_changed timestamp_ntz, deleted boolean")


def _paired_steps(snapshots: DataFrame, null_safe: bool = True) -> DataFrame:
    """Every (key, step k) with its old (k-1) and new (k) payload, the operation and k's time."""
    steps = snapshots.select(F.col("snapshot_no").alias("_k"), F.col("taken_at").alias("_t")).distinct()
    new = snapshots.select(KEY, F.col("snapshot_no").alias("_k"), F.lit(True).alias("_in_new"),
                           *[F.col(c).alias(f"_new_{c}") for c in PAYLOAD])
    old = snapshots.select(KEY, (F.col("snapshot_no") + 1).alias("_k"), F.lit(True).alias("_in_old"),
                           *[F.col(c).alias(f"_old_{c}") for c in PAYLOAD])
    paired = new.join(old, [KEY, "_k"], "full_outer").join(steps, "_k")
    olds = [F.col(f"_old_{c}") for c in PAYLOAD]
    news = [F.col(f"_new_{c}") for c in PAYLOAD]
    changed = any_differs(olds, news) if null_safe else \
        F.coalesce(*[(o != n) for o, n in zip(olds, news)], F.lit(False))
    op = F.when(F.col("_in_new").isNull(), "DELETE").when(F.col("_in_old").isNull(), "INSERT") \
        .when(changed, "UPDATE")
    return paired.withColumn("OPERATION", op)


def _as_log(paired: DataFrame) -> DataFrame:
    is_delete = F.col("OPERATION") == "DELETE"
    values = [F.when(is_delete, F.col(f"_old_{c}")).otherwise(F.col(f"_new_{c}")).alias(c) for c in PAYLOAD]
    return paired.filter(F.col("OPERATION").isNotNull()) \
        .select(KEY, *values, "OPERATION", F.col("_t").alias("DATA_CHANGE_DATETIME"))


def change_log(snapshots: DataFrame, null_safe: bool = True) -> DataFrame:
    """INSERT/UPDATE/DELETE rows for every step k-1 -> k; the first snapshot is all INSERTs."""
    return _as_log(_paired_steps(snapshots, null_safe))


def diff_pair(old: DataFrame, new: DataFrame, change_time, null_safe: bool = True) -> DataFrame:
    """Changes from the rows of ``old`` to the rows of ``new`` by key, all stamped ``change_time``."""
    o = old.select(KEY, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_old_{c}") for c in PAYLOAD])
    n = new.select(KEY, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"_new_{c}") for c in PAYLOAD])
    olds = [F.col(f"_old_{c}") for c in PAYLOAD]
    news = [F.col(f"_new_{c}") for c in PAYLOAD]
    changed = any_differs(olds, news) if null_safe else \
        F.coalesce(*[(a != b) for a, b in zip(olds, news)], F.lit(False))
    op = F.when(F.col("_in_new").isNull(), "DELETE").when(F.col("_in_old").isNull(), "INSERT") \
        .when(changed, "UPDATE")
    paired = o.join(n, KEY, "full_outer").withColumn("OPERATION", op) \
        .withColumn("_t", ntz_literal(change_time))
    return _as_log(paired)


def diff_snapshots(snapshots: DataFrame, old_no: int, new_no: int, null_safe: bool = True) -> DataFrame:
    """Changes between two chosen snapshots, stamped with the new snapshot's time.

    A missing ``old_no`` counts as empty.  Both sides are selected with literal
    filters that reach the Parquet scan; the stamp is one scalar aggregate.
    """
    old = snapshots.filter(F.col("snapshot_no") == old_no)
    new = snapshots.filter(F.col("snapshot_no") == new_no)
    new_time = new.agg(F.max("taken_at")).first()[0]
    return diff_pair(old, new, new_time, null_safe)


def changed_column_rows(snapshots: DataFrame) -> DataFrame:
    """One row per UPDATE and payload column that changed, with old and new values as text."""
    paired = _paired_steps(snapshots).filter(F.col("OPERATION") == "UPDATE")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_old_{c}").cast("string").alias("old_value"),
                               F.col(f"_new_{c}").cast("string").alias("new_value"),
                               (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_changed"))
                      for c in PAYLOAD])
    return paired.select(KEY, F.col("_k").alias("snapshot_no"), F.inline(cells)) \
        .filter("_changed").drop("_changed")


def version_history(log: DataFrame) -> DataFrame:
    """Slowly changing history: one row per version with ``valid_from``/``valid_to``.

    A version starts at an INSERT or UPDATE and ends at the key's next change
    (UPDATE or DELETE).  The window is per key, whose rows are bounded by the
    number of snapshots.
    """
    w = Window.partitionBy(KEY).orderBy("DATA_CHANGE_DATETIME")
    staged = log.withColumn("valid_to", F.lead("DATA_CHANGE_DATETIME").over(w))
    return staged.filter(F.col("OPERATION") != "DELETE").select(
        *CUSTOMER_COLUMNS, F.col("DATA_CHANGE_DATETIME").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one run's changes to a current table keyed by SEQ (re-applying any run is a no-op).

    INSERT and UPDATE rows replace the key's row and set ``last_changed``.
    DELETE rows mark it ``deleted``; the mark keeps an older change from
    bringing the row back.  Changes no newer than the key's last one are
    ignored.
    """
    latest = changes.groupBy(KEY).agg(
        F.max_by(F.struct(*PAYLOAD, "OPERATION", "DATA_CHANGE_DATETIME"), "DATA_CHANGE_DATETIME").alias("c"))
    applied = latest.select(KEY, *[F.col(f"c.{c}").alias(c) for c in PAYLOAD],
                            F.col("c.DATA_CHANGE_DATETIME").alias("last_changed"),
                            (F.col("c.OPERATION") == "DELETE").alias("deleted"))
    columns = [*PAYLOAD, "last_changed", "deleted"]
    # Of equal times the row of the table stays.
    rows = target.withColumn("_new", F.lit(0)).unionByName(applied.withColumn("_new", F.lit(1)))
    last = rows.groupBy(KEY).agg(F.max_by(F.struct(*columns), F.struct("last_changed", -F.col("_new"))).alias("r"))
    return last.select(KEY, *[F.col(f"r.{c}").alias(c) for c in columns])


def replay_log(log: DataFrame, upto_time) -> DataFrame:
    """The table as of ``upto_time``: each key's latest change at or before it, unless a DELETE."""
    applied = log.filter(F.col("DATA_CHANGE_DATETIME") <= ntz_literal(upto_time))
    latest = applied.groupBy(KEY).agg(
        F.max_by(F.struct(*PAYLOAD, "OPERATION"), "DATA_CHANGE_DATETIME").alias("c"))
    return latest.filter(F.col("c.OPERATION") != "DELETE") \
        .select(KEY, *[F.col(f"c.{c}").alias(c) for c in PAYLOAD])


def count_reconciliation(snapshots: DataFrame) -> DataFrame:
    """Rows per snapshot, the previous snapshot's rows, and the difference."""
    counts = snapshots.groupBy("snapshot_no").agg(F.count(F.lit(1)).alias("row_count"))
    prev = counts.select((F.col("snapshot_no") + 1).alias("snapshot_no"), F.col("row_count").alias("previous_count"))
    return counts.join(prev, "snapshot_no", "left") \
        .withColumn("difference", F.col("row_count") - F.col("previous_count"))


# ------------------------------------------------------------------ job functions

def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_snapshots")


def extend_change_log(snapshots: DataFrame, log_path: str) -> None:
    """Append the steps after the last logged change to the log at ``log_path`` (all steps on the first run)."""
    last = read_or_empty(snapshots.sparkSession, log_path, CDC_SCHEMA).agg(F.max("DATA_CHANGE_DATETIME")).first()[0]
    if last is None:
        new = change_log(snapshots)
    else:
        # The last logged snapshot is read again, to compare the next one with it.
        base = snapshots.filter(F.col("taken_at") <= ntz_literal(last)).agg(F.max("snapshot_no")).first()[0] or 0
        new = change_log(snapshots.filter(F.col("snapshot_no") >= base)) \
            .filter(F.col("DATA_CHANGE_DATETIME") > ntz_literal(last))
    write_parquet(new, log_path, mode="append")


def customer_cdc_log(spark: SparkSession, folder: str, root: str | None = None,
                     table: JdbcTarget | str = "customer_changes",
                     files_table: str = "customer_change_files") -> DataFrame:
    """Extend the change log under ``root`` with new snapshots and publish it.

    The log is published as catalog table ``files_table`` over its Parquet
    files and copied to ``table``, which may be in a database.
    """
    root = root or scratch_path(spark, "customer_cdc")
    log_path = f"{root}/log"
    extend_change_log(_snapshots(spark, folder), log_path)
    register_external_table(spark, files_table, log_path)
    log = read_or_empty(spark, log_path, CDC_SCHEMA)
    replace_table(log.orderBy(F.col("DATA_CHANGE_DATETIME").desc()), table,
                  f"{root}/table" if isinstance(table, str) else None)
    return log


def snapshot_diff(spark: SparkSession, folder: str, old_no: int = 2, new_no: int = 3) -> DataFrame:
    return diff_snapshots(_snapshots(spark, folder), old_no, new_no)


def select_customer_snapshot(spark: SparkSession, folder: str, ref: str = "HEAD^") -> DataFrame:
    return select_snapshot(_snapshots(spark, folder), ref, CUSTOMER_COLUMNS)


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    return changed_column_rows(_snapshots(spark, folder))


def customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return version_history(change_log(_snapshots(spark, folder)))


def rebuild_snapshot_from_log(spark: SparkSession, folder: str, upto: int = 4) -> DataFrame:
    snapshots = _snapshots(spark, folder)
    upto_time = snapshots.filter(F.col("snapshot_no") == upto).agg(F.max("taken_at")).first()[0]
    if upto_time is None:
        return snapshots.limit(0).select(*CUSTOMER_COLUMNS)
    return replay_log(change_log(snapshots), upto_time)


def snapshot_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return count_reconciliation(_snapshots(spark, folder))


def merge_customer_changes(spark: SparkSession, folder: str, target_root: str | None = None) -> DataFrame:
    """Merge the changes of each snapshot into a table of current customers, step by step."""
    snapshots = _snapshots(spark, folder)
    root = target_root or scratch_path(spark, "current_customers")
    log_path = f"{root}/log"
    write_parquet(change_log(snapshots), log_path, partition_by=["DATA_CHANGE_DATETIME"])
    log = spark.read.schema(CDC_SCHEMA).parquet(log_path)
    schema = StructType.fromDDL(CURRENT_SCHEMA)
    table = spark.createDataFrame([], schema)
    for (time,) in snapshots.select("taken_at").distinct().orderBy("taken_at").collect():
        changes = log.filter(F.col("DATA_CHANGE_DATETIME") == ntz_literal(time))
        table = merge_into_table(f"{root}/current", schema, changes, ["SEQ"], merge_changes)
    return table.filter("NOT deleted").drop("deleted")
