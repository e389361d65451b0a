"""Reports on claims and on those who mail them: late reporting, policy mismatches, origins and file quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablepipes.functions.columns import calendar_date
from tablepipes.plans.claims import (
    CLAIM_COLUMNS,
    CLAIM_KEY,
    SOURCE_ORDER,
    conform_rows,
    field_rejections,
    policies_as_claim_types,
    upsert_current_claims,
)
from tablepipes.sources.claim_mail import (
    attachment_lines,
    header_names,
    is_claim_attachment,
    parse_csv_attachments,
)
from tablepipes.tables import read_table

# Descriptive fields that claims and policies both hold.
SHARED_FIELDS = ["insured_name", "months_insured", "policy_start_date", "broker_id"]


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def loss_triangle(claims: DataFrame) -> DataFrame:
    """Claims and incurred amounts per month of loss and calendar months until they were reported.

    Claims without two readable dates are left out.  The cumulative columns
    hold all claims of the month of loss reported within that many months.
    """
    dated = claims.select(calendar_date(F.col("date_of_loss")).alias("_loss"),
                          calendar_date(F.col("date_reported")).alias("_reported"), "total_incurred") \
        .filter("_loss IS NOT NULL AND _reported IS NOT NULL")
    cells = dated.groupBy(
        F.trunc("_loss", "month").alias("loss_month"),
        (_month_number(F.col("_reported")) - _month_number(F.col("_loss"))).alias("lag_months")) \
        .agg(F.count(F.lit(1)).alias("claims"), F.sum(F.coalesce("total_incurred", F.lit(0.0))).alias("incurred"))
    so_far = Window.partitionBy("loss_month").orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumns({"cumulative_claims": F.sum("claims").over(so_far),
                              "cumulative_incurred": F.sum("incurred").over(so_far)})


def policy_mismatches(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Pairs of a claim and its policy that differ in a shared field where both have a value."""
    dimension = policies_as_claim_types(policies) \
        .select("policy_number", *[F.col(c).alias(f"{c}_policy") for c in SHARED_FIELDS]).distinct()
    differs = F.lit(False)
    for c in SHARED_FIELDS:
        differs = differs | F.coalesce(F.col(c) != F.col(f"{c}_policy"), F.lit(False))
    both = [name for c in SHARED_FIELDS for name in (c, f"{c}_policy")]
    return claims.join(dimension, "policy_number").filter(differs).select(*CLAIM_KEY, *both)


def claim_origins(mails: DataFrame) -> DataFrame:
    """The mail, attachment and line that each current claim was read from, and how often it was sent.

    The current claim is the first line of the latest day on which its key was received.
    """
    attachments = mails.filter(is_claim_attachment(F.col("attachment_name")))
    parsed = parse_csv_attachments(attachments, keep=("mail_id", "received_at", "attachment_name", "sender"))
    lines = conform_rows(parsed, keep=(*SOURCE_ORDER, "sender")).filter("claim_reference IS NOT NULL")
    newest_day_first = F.struct((-F.unix_date(F.to_date("received_at"))).alias("day"), *SOURCE_ORDER)
    origin = F.struct("mail_id", "attachment_name", "row_no", "sender", "received_at")
    return lines.groupBy(*CLAIM_KEY).agg(
        F.min_by(origin, newest_day_first).alias("_origin"), F.count(F.lit(1)).alias("times_received"),
        F.min("received_at").alias("first_received_at")) \
        .select(*CLAIM_KEY, "_origin.*", "times_received", "first_received_at")


def sender_scorecard(mails: DataFrame) -> DataFrame:
    """Per sender: mails, claim files, and how many files and fields cause trouble.

    A file is resent when any earlier claim file has the same content, and
    drifted when its header names are not exactly the target columns.
    """
    files = mails.filter(is_claim_attachment(F.col("attachment_name")) & F.col("content").isNotNull())
    target, names = F.array(*[F.lit(c) for c in CLAIM_COLUMNS]), header_names(F.col("content"))
    drifted = (F.size(F.array_except(names, target)) > 0) | (F.size(F.array_except(target, names)) > 0)
    per_sender = mails.groupBy("sender").agg(F.count_distinct("mail_id").alias("mails"),
                                             F.max("received_at").alias("last_received_at"))
    per_file = files.groupBy("sender").agg(
        F.count(F.lit(1)).alias("claim_files"), F.count_if(drifted).alias("drifted_files"),
        F.sum(F.size(attachment_lines(F.col("content"))) - 1).alias("data_lines"))
    originals = files.groupBy(F.sha2("content", 256)) \
        .agg(F.min_by("sender", F.struct("received_at", "mail_id", "attachment_name")).alias("sender")) \
        .groupBy("sender").agg(F.count(F.lit(1)).alias("_originals"))
    rejected = field_rejections(parse_csv_attachments(files, keep=("mail_id", "attachment_name", "sender")),
                                keep=("sender",)) \
        .groupBy("sender").agg(F.count(F.lit(1)).alias("rejected_fields"))
    joined = per_sender.join(per_file, "sender", "left").join(originals, "sender", "left") \
        .join(rejected, "sender", "left").na.fill(0)
    return joined.select("sender", "mails", "claim_files",
                         (F.col("claim_files") - F.col("_originals")).alias("resent_files"),
                         "drifted_files", "data_lines", "rejected_fields", "last_received_at")


# ------------------------------------------------------------------ job functions

def claims_loss_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Claims by month of loss and months until they were reported."""
    return loss_triangle(upsert_current_claims(spark, folder))


def claim_policy_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Current claims whose descriptive fields disagree with the policy table."""
    return policy_mismatches(upsert_current_claims(spark, folder), read_table(spark, folder, "policies"))


def claim_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Where the values of every current claim came from."""
    return claim_origins(read_table(spark, folder, "claim_mails"))


def claim_sender_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """How clean the claim files of each sender are."""
    return sender_scorecard(read_table(spark, folder, "claim_mails"))
