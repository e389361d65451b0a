"""Claims jobs: mailed bordereaux to a conformed, deduplicated, enriched claims table.

Flow: select attachments -> parse CSV by header -> conform to the target
schema -> stamp the load date and keep the first row per claim key ->
append to a history partitioned by load date -> overlay the policy
dimension -> three subsets (open, recent, high paid) -> exports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import parse_flag
from tablepipes.operators.dedupe import keep_first
from tablepipes.session import scratch_path
from tablepipes.sinks.keyed_tables import merge_into_table
from tablepipes.sinks.writers import (
    JdbcTarget,
    overwrite_partitions,
    read_table_at,
    stored_table,
    write_csv,
    write_lakehouse_table,
    write_parquet,
)
from tablepipes.sources.claim_mail import (
    is_claim_attachment,
    parse_csv_attachments,
    select_attachments,
)
from tablepipes.tables import read_or_empty, read_partitions, read_table

# Target claim schema: column name and type, in output order.
CLAIM_SCHEMA = [
    ("policy_number", "string"), ("months_insured", "bigint"), ("has_claims", "boolean"),
    ("items_insured", "bigint"), ("claim_reference", "string"), ("insured_name", "string"),
    ("policy_start_date", "string"), ("date_of_loss", "string"), ("date_reported", "string"),
    ("claim_status", "string"), ("loss_type", "string"), ("paid_amount", "double"),
    ("reserve_amount", "double"), ("total_incurred", "double"), ("claim_propensity", "double"),
    ("broker_id", "string"),
]
CLAIM_COLUMNS = [c for c, _ in CLAIM_SCHEMA]
INGEST_COLUMNS = [*CLAIM_COLUMNS, "date_loaded"]
CLAIM_KEY = ["policy_number", "claim_reference"]
SOURCE_ORDER = ["received_at", "mail_id", "attachment_name", "row_no"]
# Columns the policy dimension overlays on the claim facts.
POLICY_COLUMNS = ["months_insured", "has_claims", "insured_name", "policy_start_date", "reserve_amount",
                  "total_incurred", "claim_propensity", "broker_id"]
DEFAULT_AS_OF = dt.date(2025, 6, 30)
RECENT_DAYS = 90
HIGH_PAID = 10000
EXPORTED_SUBSETS = ["open_pending_claims", "claims_last_90_days", "paid_amount_greater_10000"]


# Text that is read as a number; other text that a cast would take, such as NaN, inf or 5d, is not.
NUMBERS = {"bigint": r"^\s*[+-]?\d+\s*$", "double": r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"}


def _typed(text: Column, dtype: str) -> Column:
    value = F.nullif(text, F.lit(""))
    if dtype == "boolean":
        return parse_flag(value)
    if dtype == "string":
        return value
    return F.when(value.rlike(NUMBERS[dtype]), value.try_cast(dtype))


# The columns below are the same for every batch, and making them takes longer than a small batch: they are made once.

@cache
def _target_columns() -> list[Column]:
    return [_typed(F.col("record").getItem(c), t).alias(c) for c, t in CLAIM_SCHEMA]


def conform_rows(parsed: DataFrame, keep: tuple[str, ...] = ("mail_id", "attachment_name", "row_no")) -> DataFrame:
    """Target columns by exact header name: absent or empty -> null, unreadable -> null, extras dropped."""
    return parsed.select(*_target_columns(), *keep)


def field_rejections(parsed: DataFrame, keep: tuple[str, ...] = ("mail_id", "attachment_name", "row_no")) -> DataFrame:
    """Non-empty fields of typed columns whose text does not read as the target type."""
    record = F.col("record")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), record.getItem(c).alias("raw_value"),
                 (F.map_contains_key(record, c) & (record.getItem(c) != "")
                  & _typed(record.getItem(c), t).isNull()).alias("_rejected"))
        for c, t in CLAIM_SCHEMA if t != "string"])
    return parsed.select(*keep, F.inline(cells)).filter("_rejected").drop("_rejected")


def ingest_batch(attachments: DataFrame, loaded_on: dt.date | Column) -> DataFrame:
    """Conform, stack and stamp ``date_loaded``; keep the first row per claim key (nulls equal).

    "First" is the smallest (received_at, mail_id, attachment_name, row_no).
    """
    parsed = parse_csv_attachments(attachments, keep=("mail_id", "received_at", "attachment_name"))
    conformed = conform_rows(parsed, keep=tuple(SOURCE_ORDER))
    stamp = loaded_on if isinstance(loaded_on, Column) else F.lit(loaded_on)
    staged = conformed.withColumn("date_loaded", stamp.cast("date"))
    first = keep_first(staged, [*CLAIM_KEY, "date_loaded"], SOURCE_ORDER)
    return first.select(*INGEST_COLUMNS)


@cache
def _policy_columns() -> list[Column]:
    types = dict(CLAIM_SCHEMA)
    cols = [F.col("policy_number").cast("string").alias("policy_number")]
    for c in POLICY_COLUMNS:
        if c == "has_claims":
            flag = F.col(c).cast("int")
            cols.append(F.when(flag == 1, True).when(flag == 0, False).otherwise(F.lit(None).cast("boolean")).alias(c))
        else:
            cols.append(F.col(c).cast(types[c]).alias(c))
    return cols


def policies_as_claim_types(policies: DataFrame) -> DataFrame:
    """The policy dimension read with the claim types (``has_claims`` 1/0 -> true/false)."""
    return policies.select(*_policy_columns())


@cache
def _overlay_columns() -> tuple[list[Column], list[Column]]:
    """The policy values under names of their own, and the claim columns with these values laid over them."""
    values = [F.col("policy_number"), *[F.col(c).alias(f"_p_{c}") for c in POLICY_COLUMNS]]
    return values, [F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in POLICY_COLUMNS else F.col(c)
                    for c in INGEST_COLUMNS]


def enrich(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Overlay policy values (where not null) on claims; keep rows with a claim reference.

    A claim matching k policy rows gives k rows; one matching none keeps its
    own values.  The claim-reference filter only touches claim columns, so it
    runs before the join.
    """
    values, overlaid = _overlay_columns()
    dim = policies_as_claim_types(policies).select(*values)
    facts = claims.filter(F.col("claim_reference").isNotNull())
    joined = facts.join(dim, "policy_number", "left")
    return joined.select(*overlaid)


def open_claims(enriched: DataFrame) -> DataFrame:
    """Rows whose status is exactly ``Open`` (the export is named for open and pending)."""
    return enriched.filter(F.col("claim_status") == "Open")


def claim_age(as_of: dt.date) -> Column:
    """Days from the report of a claim to ``as_of``; null where the date cannot be read."""
    reported = F.when(F.col("date_reported").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date_reported").try_cast("date"))
    return F.datediff(F.lit(as_of), reported)


def recent_claims(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Rows reported at most ``days`` before ``as_of`` (future dates kept), with the age in days."""
    return enriched.withColumn("days_since_reported", claim_age(as_of)).filter(F.col("days_since_reported") <= days)


def high_paid_claims(enriched: DataFrame, threshold: float = HIGH_PAID) -> DataFrame:
    """Rows with ``paid_amount`` strictly above ``threshold``."""
    return enriched.filter(F.col("paid_amount") > threshold)


def broker_summary(enriched: DataFrame) -> DataFrame:
    """Per broker (null is a group): rows, counts by status, paid and incurred totals."""
    status = F.col("claim_status")
    return enriched.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(status == "Open").alias("open_claims"),
        F.count_if(status == "Pending").alias("pending_claims"),
        F.count_if(status == "Closed").alias("closed_claims"),
        F.sum("paid_amount").alias("paid_total"),
        F.sum("total_incurred").alias("incurred_total"))


ARCHIVE_SCHEMA = ("mail_id bigint, received_at timestamp_ntz, attachment_name string, content string, "
                  "received_on date")


def append_batches(attachments: DataFrame, history_path: str) -> list[dt.date]:
    """Append daily batches (UTC date of ``received_at``) to the claims history.

    The attachments are archived beside the history, each once.  The mails of
    one date may come in several runs: each run rebuilds the dates it touches
    from all their archived attachments, with duplicates removed within a date
    only.
    So nothing is lost or added twice however the mails are split or repeated,
    and other dates are untouched.  Returns the dates rebuilt.
    """
    archive_path = f"{history_path.rstrip('/')}_attachments"
    received = attachments.select("mail_id", "received_at", "attachment_name", "content",
                                  F.to_date("received_at").alias("received_on"))
    dates = [r[0] for r in received.select("received_on").distinct().collect()]

    def archived() -> DataFrame:
        return read_partitions(attachments.sparkSession, archive_path, ARCHIVE_SCHEMA, "received_on", dates)

    name = ["mail_id", "attachment_name"]
    received.join(archived().select(name), name, "left_anti") \
        .write.mode("append").partitionBy("received_on").parquet(archive_path)
    batches = archived().dropDuplicates(name)
    overwrite_partitions(ingest_batch(batches, F.to_date("received_at")), history_path, ["date_loaded"])
    return dates


def read_history(spark: SparkSession, history_path: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """The claims history, or that of some load dates, typed and empty when nothing has been appended yet."""
    schema = ", ".join(f"{c} {t}" for c, t in CLAIM_SCHEMA) + ", date_loaded date"
    rows = read_or_empty(spark, history_path, schema) if dates is None \
        else read_partitions(spark, history_path, schema, "date_loaded", dates)
    return rows.select(*INGEST_COLUMNS)


CURRENT_COLUMNS = [*CLAIM_KEY, *[c for c in CLAIM_COLUMNS if c not in CLAIM_KEY], "date_loaded", "first_loaded"]


def merge_current(current: DataFrame | None, history_rows: DataFrame) -> DataFrame:
    """Current state per claim key: the latest ``date_loaded`` wins as a whole; ``first_loaded`` kept.

    Merging batch by batch gives the same table as one merge of the whole
    history, since both keep the latest version and the earliest load date.
    A date that is loaded again, corrected, replaces the rows of that date.
    """
    incoming = history_rows.filter(F.col("claim_reference").isNotNull()) \
        .withColumn("first_loaded", F.col("date_loaded"))
    rows = incoming.select(*CURRENT_COLUMNS, F.lit(1).alias("_run"))
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS, F.lit(0).alias("_run")).unionByName(rows)
    others = [c for c in CURRENT_COLUMNS if c not in CLAIM_KEY and c != "first_loaded"]
    agg = rows.groupBy(*CLAIM_KEY).agg(
        F.max_by(F.struct(*others), F.struct("date_loaded", "_run")).alias("_row"),
        F.min("first_loaded").alias("first_loaded"))
    return agg.select(*CLAIM_KEY, *[F.col(f"_row.{c}").alias(c) for c in others], "first_loaded")


def load_changes(history: DataFrame) -> DataFrame:
    """Per claim key, the fields that changed (null-safely) from one daily load to the key's previous load.

    A key is loaded at most once per date, so the window per key holds at
    most one row per load date, however many claims one key gathers.
    """
    keyed = history.filter(F.col("claim_reference").isNotNull())
    loads = Window.partitionBy(*CLAIM_KEY).orderBy("date_loaded")
    fields = [c for c in CLAIM_COLUMNS if c not in CLAIM_KEY]
    staged = keyed.select(*CLAIM_KEY, "date_loaded", F.lag("date_loaded").over(loads).alias("previous_loaded"),
                          *[F.col(c).alias(f"_new_{c}") for c in fields],
                          *[F.lag(c).over(loads).alias(f"_old_{c}") for c in fields])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_old_{c}").cast("string").alias("old_value"),
                               F.col(f"_new_{c}").cast("string").alias("new_value"),
                               (~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))).alias("_changed"))
                      for c in fields])
    return staged.filter(F.col("previous_loaded").isNotNull()) \
        .select(*CLAIM_KEY, "date_loaded", "previous_loaded", F.inline(cells)) \
        .filter("_changed").drop("_changed")


# ------------------------------------------------------------------ job functions

def _mails(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_mails")


def _claim_attachments(spark: SparkSession, folder: str) -> DataFrame:
    mails = _mails(spark, folder)
    return mails.filter(is_claim_attachment(F.col("attachment_name")))


def select_claim_attachments(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                             lookback_days: int = 200) -> DataFrame:
    return select_attachments(_mails(spark, folder), as_of, lookback_days)


def parse_claim_csv(spark: SparkSession, folder: str) -> DataFrame:
    return parse_csv_attachments(_claim_attachments(spark, folder))


def conform_claim_rows(spark: SparkSession, folder: str) -> DataFrame:
    return conform_rows(parse_claim_csv(spark, folder))


def claim_field_quarantine(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected claim fields, written to a quarantine table and returned from it."""
    path = quarantine_path or scratch_path(spark, "claim_field_quarantine")
    write_parquet(field_rejections(parse_claim_csv(spark, folder)), path)
    return spark.read.parquet(path)


def _ingested(spark: SparkSession, folder: str, as_of: dt.date, lookback_days: int = 200) -> DataFrame:
    return ingest_batch(select_attachments(_mails(spark, folder), as_of, lookback_days), as_of)


def _enriched(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
              policies: JdbcTarget | str | None = None) -> DataFrame:
    """The day's batch with the policy values; taken from the written history, so that filters do not parse the mails again."""
    dimension = read_table(spark, folder, "policies") if policies is None else read_table_at(spark, policies)
    return enrich(ingest_claims(spark, folder, as_of), dimension)


def ingest_claims(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  lookback_days: int = 200, history_path: str | None = None) -> DataFrame:
    """Add the batch of day ``as_of`` to the claims history and return it from there.

    Another run for the same day replaces that day's batch; other days stay.
    """
    path = history_path or scratch_path(spark, "claims_history")
    overwrite_partitions(_ingested(spark, folder, as_of, lookback_days), path, ["date_loaded"])
    return read_history(spark, path).filter(F.col("date_loaded") == F.lit(as_of))


def enrich_claims(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  policies: JdbcTarget | str | None = None,
                  table: JdbcTarget | str = "enriched_claims") -> DataFrame:
    """Claims with the values of their policies, kept as a table.

    ``policies`` names the database or catalog table of the policies; by
    default they are read from ``folder``.
    """
    return stored_table(_enriched(spark, folder, as_of, policies), table)


def claims_open(spark: SparkSession, folder: str) -> DataFrame:
    return open_claims(_enriched(spark, folder))


def claims_last_90_days(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return recent_claims(_enriched(spark, folder, as_of), as_of)


def claims_paid_over_10000(spark: SparkSession, folder: str) -> DataFrame:
    return high_paid_claims(_enriched(spark, folder))


def claims_by_broker(spark: SparkSession, folder: str) -> DataFrame:
    return broker_summary(_enriched(spark, folder))


def claims_history_append(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Every date's claim attachments (read or not) appended to the history; the history returned."""
    path = history_path or scratch_path(spark, "claims_history")
    append_batches(_claim_attachments(spark, folder), path)
    return read_history(spark, path)


def upsert_current_claims(spark: SparkSession, folder: str, current_path: str | None = None) -> DataFrame:
    """Merge the claims history into the current claims table at ``current_path`` and return the table.

    The latest load of a key wins, its first load date is kept.
    """
    path = current_path or scratch_path(spark, "current_claims")
    history = claims_history_append(spark, folder).filter(F.col("claim_reference").isNotNull())
    return merge_into_table(path, merge_current(None, history).schema, history, CLAIM_KEY, merge_current)


def claims_lakehouse_export(spark: SparkSession, folder: str, export_root: str | None = None,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First run of the claims job: ingest into an empty history, enrich, split and export.

    The three subsets are replaced as lakehouse tables (schema may evolve) and
    written to local CSV folders matched by position.  Returns one row per
    exported table with its row count, counted from the written tables.
    """
    root = export_root or scratch_path(spark, "claims_export")
    history_path = f"{root}/history"
    batch = ingest_batch(select_attachments(_mails(spark, folder), as_of), as_of)
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("date_loaded").parquet(history_path)
    enriched_path = f"{root}/enriched"
    write_parquet(enrich(read_history(spark, history_path), read_table(spark, folder, "policies")), enriched_path)
    enriched = spark.read.parquet(enriched_path)
    subsets = [open_claims(enriched), recent_claims(enriched, as_of), high_paid_claims(enriched)]
    counts = []
    for name, frame in zip(EXPORTED_SUBSETS, subsets):
        write_lakehouse_table(frame, name, mode="overwrite", path=f"{root}/lakehouse/{name}")
        write_csv(frame, f"{root}/local/{name}")
        counts.append((name, spark.table(name).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def claim_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Field-level changes between consecutive daily loads of each claim in the history."""
    return load_changes(claims_history_append(spark, folder))
