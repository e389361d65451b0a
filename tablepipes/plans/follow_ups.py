"""Whom to contact after an event: sign-up sheet visitors with what is known about their company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.functions.columns import utc_wall_time
from tablepipes.operators.dedupe import keep_first
from tablepipes.plans.crm_reports import latest_snapshot_no, read_reports
from tablepipes.plans.leads import read_leads
from tablepipes.tables import read_table

VISITOR_COLUMNS = ["full_name", "company", "job_title", "wants_demo"]


def name_key(text: Column) -> Column:
    """Text without outer white space and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.btrim(text, F.lit(" \t\r\n"))), F.lit(""))


def latest_sign_ups(visitors: DataFrame) -> DataFrame:
    """The latest submission per e-mail address; unreadable times count as earliest, ties go by the other columns."""
    written = F.when(F.col("submitted_at").rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}\z"), F.col("submitted_at"))
    at = utc_wall_time(F.try_to_timestamp(written, F.lit("M/d/yyyy HH:mm:ss")))
    keyed = visitors.withColumns({"email_key": name_key(F.col("email")), "_at": at}).filter("email_key IS NOT NULL")
    age = -F.unix_micros(F.col("_at").cast("timestamp"))
    order = {"_unread": F.col("_at").isNull(), "_age": age}
    for c in VISITOR_COLUMNS:
        order |= {f"_no_{c}": F.col(c).isNull(), f"_by_{c}": F.col(c)}
    return keep_first(keyed.withColumns(order), ["email_key"], list(order)).select("email_key", *VISITOR_COLUMNS)


def with_company_facts(visitors: DataFrame, reports: DataFrame, leads: DataFrame) -> DataFrame:
    """Add how often a visitor's company occurs in the CRM report and the leads, and its largest deal."""
    crm = reports.groupBy(name_key(F.col("COMPANY")).alias("_company")).agg(F.count(F.lit(1)).alias("crm_leads"))
    known = leads.groupBy(name_key(F.col("COMPANY_NAME")).alias("_company")) \
        .agg(F.count(F.lit(1)).alias("lead_rows"), F.max("DEAL_VALUE").alias("max_deal_value"))
    return visitors.withColumn("_company", name_key(F.col("company"))) \
        .join(crm, "_company", "left").join(known, "_company", "left") \
        .na.fill(0, ["crm_leads", "lead_rows"]) \
        .select(*visitors.columns, "crm_leads", "lead_rows", "max_deal_value")


def booth_follow_up_list(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booth visitor, with what the latest CRM report and the lead table know about their company."""
    reports = read_reports(spark, folder)
    latest = reports.filter(F.col("snapshot_no") == F.lit(latest_snapshot_no(reports)))
    return with_company_facts(latest_sign_ups(read_table(spark, folder, "booth_visitors")), latest, read_leads(spark, folder))
