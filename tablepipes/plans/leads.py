"""Lead and sign-up sheet exports.

The lead table is published in three shapes: five contact columns as JSON
Lines, the same columns as a Parquet catalog table, and high-value leads as
a database table.  Every export replaces its destination, so a rerun never
doubles rows.  Checks before export group leads by normalized e-mail and
reconcile row counts of a source and its copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablepipes.operators.checksums import differing_buckets
from tablepipes.operators.dedupe import keep_first
from tablepipes.session import scratch_path
from tablepipes.sinks.writers import (
    JdbcTarget,
    read_table_at,
    register_external_table,
    replace_table,
    write_jsonl,
    write_parquet,
)
from tablepipes.sources.databases import read_in_ranges
from tablepipes.tables import read_table

LEAD_SCHEMA = ("FIRST_NAME string, LAST_NAME string, COMPANY_NAME string, ADDRESS string, CITY string, "
               "COUNTY string, POSTAL string, PHONE1 string, PHONE2 string, EMAIL string, WEB string, "
               "DEAL_VALUE int")
CONTACT_COLUMNS = ["FIRST_NAME", "LAST_NAME", "COMPANY_NAME", "EMAIL", "WEB"]
HIGH_VALUE_COLUMNS = [*CONTACT_COLUMNS, "CITY", "DEAL_VALUE"]
HIGH_VALUE_MIN = 4000
PREVIEW_ORDER = ["LAST_NAME", "FIRST_NAME", "EMAIL"]
BOOTH_DROPPED = "favorite_color"


def read_leads(spark: SparkSession, source: JdbcTarget | str) -> DataFrame:
    """The lead table, from a database or a folder, with its declared schema (names and types fixed, not inferred)."""
    if isinstance(source, JdbcTarget):
        return read_in_ranges(spark, source, "DEAL_VALUE").to(StructType.fromDDL(LEAD_SCHEMA))
    return spark.read.schema(LEAD_SCHEMA).parquet(f"{source.rstrip('/')}/leads.parquet")


def contacts(leads: DataFrame) -> DataFrame:
    return leads.select(*CONTACT_COLUMNS)


def high_value(leads: DataFrame, minimum: int = HIGH_VALUE_MIN) -> DataFrame:
    """Leads with ``DEAL_VALUE >= minimum`` (the bound is kept), seven columns."""
    return leads.filter(F.col("DEAL_VALUE") >= minimum).select(*HIGH_VALUE_COLUMNS)


def email_key(email: Column) -> Column:
    """E-mail in lower case, without the spaces, tabs and line ends around it."""
    return F.lower(F.btrim(email, F.lit(" \t\r\n")))


def one_lead_per_email(leads: DataFrame) -> DataFrame:
    """The lead with the largest deal value of each normalized e-mail; ties go to the first row by the other columns."""
    others = [c for c in leads.columns if c != "DEAL_VALUE"]
    keyed = leads.withColumns({"_key": email_key(F.col("EMAIL")), "_smaller_deal": -F.col("DEAL_VALUE").cast("long")})
    return keep_first(keyed, ["_key"], ["_smaller_deal", *others]).select(*leads.columns)


def group_by_email(leads: DataFrame) -> DataFrame:
    """Per normalized e-mail: rows, distinct full rows, largest deal value.

    Two aggregations instead of a distinct count: the first collapses equal
    rows (combined map-side), the second sums per key, so a key holding a
    large share of rows still costs one partial row per task.
    """
    keyed = leads.withColumn("email_key", email_key(F.col("EMAIL")))
    per_row = keyed.groupBy("email_key", *leads.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("email_key").agg(
        F.sum("_n").alias("lead_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("DEAL_VALUE").alias("max_deal_value"))


def reconcile_counts(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: ``source_rows``, ``copy_rows`` and their difference, counted in one pass over both."""
    sides = source.select(F.lit(True).alias("_source")).unionByName(copy.select(F.lit(False).alias("_source")))
    counts = sides.agg(F.count_if(F.col("_source")).alias("source_rows"),
                       F.count_if(~F.col("_source")).alias("copy_rows"))
    return counts.withColumn("difference", F.col("source_rows") - F.col("copy_rows"))


def preview(leads: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by last name, first name, e-mail, then the other columns (top-k, no full sort)."""
    order = [*PREVIEW_ORDER, *[c for c in leads.columns if c not in PREVIEW_ORDER]]
    return leads.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def booth_export(visitors: DataFrame) -> DataFrame:
    """The sign-up sheet as text, without the dropped column; empty cells stay empty strings."""
    return visitors.select(*[F.col(c).cast("string").alias(c) for c in visitors.columns if c != BOOTH_DROPPED])


# ------------------------------------------------------------------ job functions

def _exported_contacts(leads: DataFrame, path: str) -> DataFrame:
    write_jsonl(contacts(leads), path)
    schema = ", ".join(f"{c} string" for c in CONTACT_COLUMNS)
    return leads.sparkSession.read.schema(schema).json(path).select(*CONTACT_COLUMNS)


def export_leads_jsonl(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the contact columns as JSON Lines at ``path`` (replacing it) and return what was written."""
    return _exported_contacts(read_leads(spark, folder), path or scratch_path(spark, "leads_jsonl"))


def lead_dedupe_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the contacts of one lead per e-mail address as JSON Lines at ``path`` (replacing it) and return them."""
    return _exported_contacts(one_lead_per_email(read_leads(spark, folder)), path or scratch_path(spark, "unique_leads"))


def export_leads_catalog(spark: SparkSession, folder: str, location: str | None = None,
                         table: str = "lead_contacts") -> DataFrame:
    """Write the contact columns as Parquet at ``location`` and (re)create ``table`` over it."""
    out = location or scratch_path(spark, "lead_contacts")
    write_parquet(contacts(read_leads(spark, folder)), out)
    register_external_table(spark, table, out)
    return spark.table(table)


def high_value_leads(spark: SparkSession, source: JdbcTarget | str, destination: JdbcTarget | str = "high_value_leads",
                     path: str | None = None) -> DataFrame:
    """Replace the destination table with the high-value leads of a database table or folder; return its contents."""
    if isinstance(destination, str):
        path = path or scratch_path(spark, destination)
    replace_table(high_value(read_leads(spark, source)), destination, path)
    return read_table_at(spark, destination)


def lead_count_reconciliation(spark: SparkSession, folder: str, copy: JdbcTarget | str | None = None) -> DataFrame:
    """Counts of the lead source and its high-value copy.

    An existing ``copy`` is read as it is; without one a new copy is made.
    """
    copied = high_value_leads(spark, folder) if copy is None else read_table_at(spark, copy)
    return reconcile_counts(read_leads(spark, folder), copied)


def stale_lead_copies(spark: SparkSession, folder: str, copy: JdbcTarget | str) -> DataFrame:
    """Groups of e-mail addresses whose leads differ between the source and its high-value copy; none if it is true."""
    return differing_buckets(high_value(read_leads(spark, folder)), read_table_at(spark, copy), ["EMAIL"])


def leads_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return group_by_email(read_leads(spark, folder))


def preview_leads(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return preview(read_leads(spark, folder), n)


def export_booth_visitors(spark: SparkSession, folder: str, destination: JdbcTarget | str = "booth_visitors",
                          path: str | None = None) -> DataFrame:
    """Replace the destination table with the published sign-up sheet and return its contents."""
    if isinstance(destination, str):
        path = path or scratch_path(spark, destination)
    replace_table(booth_export(read_table(spark, folder, "booth_visitors")), destination, path)
    return read_table_at(spark, destination)
