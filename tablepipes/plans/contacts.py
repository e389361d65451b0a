"""Contacts from several sources: leads, customers and the visitors of an event booth.

The leads come as CSV files, the customers from a database table and the
visitors from a sign-up sheet.  They are stacked into one table whose rows can
be traced to their source, or linked to one contact each by the e-mail
addresses and phone numbers that they share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.operators.components import connected_components
from tablepipes.operators.frames import drop_matching, map_columns_of_type, union_diagonal
from tablepipes.operators.row_ids import with_row_ids
from tablepipes.plans.follow_ups import name_key
from tablepipes.plans.leads import LEAD_SCHEMA
from tablepipes.session import cut_lineage, scratch_path
from tablepipes.sinks.writers import JdbcTarget, read_table_at, write_csv
from tablepipes.sources.files import read_csv

#: Columns of the register and the source columns that fill them.
REGISTER = {
    "leads": {"FIRST_NAME": "first_name", "LAST_NAME": "last_name", "COMPANY_NAME": "company", "EMAIL": "email",
              "PHONE1": "phone", "PHONE2": "phone2", "CITY": "city", "POSTAL": "postal_code"},
    "customer_pii": {"first_name": "first_name", "last_name": "last_name", "email": "email", "phone_number": "phone",
                     "City": "city", "Postal_Code": "postal_code"},
    "booth_visitors": {"full_name": "full_name", "company": "company", "email": "email"},
}
REGISTER_COLUMNS = ["row_id", "source", "first_name", "last_name", "full_name", "company", "email", "phone", "phone2",
                    "city", "postal_code"]
#: Columns with e-mail addresses and with phone numbers.
IDENTIFIERS = {"leads": (["EMAIL"], ["PHONE1", "PHONE2"]), "customer_pii": (["email"], ["phone_number"]),
               "booth_visitors": (["email"], [])}


def _tidy(text: Column) -> Column:
    """Text without outer white space; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit(" \t\r\n")), F.lit(""))


def stack_contacts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per row of each source, repeated ones too, with an id of its own that stays the same on every run."""
    frames = []
    for name, rows in sources.items():
        columns = REGISTER[name]
        tagged = with_row_ids(rows, name)
        chosen = tagged.select("row_id", "source", *[F.col(c).alias(new) for c, new in columns.items()])
        frames.append(map_columns_of_type(chosen, "string", _tidy))
    return union_diagonal(*frames).select(*REGISTER_COLUMNS)


def row_identifiers(rows: DataFrame, emails: list[str], phones: list[str]) -> Column:
    """The e-mail addresses and phone numbers of a row, each once, as text with its kind in front."""
    def tag(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{kind}:"), value)

    found = [tag("email", name_key(rows[c])) for c in emails]
    found += [tag("phone", F.nullif(F.regexp_replace(rows[c], "[^0-9]", ""), F.lit(""))) for c in phones]
    return F.array_distinct(F.array_compact(F.array(*found)))


def link_identities(sources: dict[str, DataFrame]) -> DataFrame:
    """The contact of every identifier, and how many rows of each source carry it.

    Identifiers that are connected through any chain of shared rows belong to
    one contact, which is named by the smallest of them.  Rows are counted by
    their identifiers before anything is shuffled, so an identifier on very
    many rows costs one partial row per task.
    """
    counts = {name: F.sum(F.when(F.col("source") == name, F.col("n")).otherwise(0)) for name in sources}
    rows = reduce(DataFrame.unionByName, [
        frame.select(F.lit(name).alias("source"), row_identifiers(frame, *IDENTIFIERS[name]).alias("ids"))
        for name, frame in sources.items()])
    rows = cut_lineage(rows.filter(F.size("ids") > 0).groupBy("source", "ids").agg(F.count(F.lit(1)).alias("n")))
    carried = rows.select("source", "n", F.explode("ids").alias("identifier")).groupBy("identifier") \
        .agg(*[count.cast("long").alias(name) for name, count in counts.items()])
    links = rows.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
    contacts = connected_components(links).withColumnsRenamed({"node": "identifier", "component": "contact_id"})
    return carried.join(contacts, "identifier", "left") \
        .select("identifier", F.coalesce("contact_id", "identifier").alias("contact_id"), *sources)


# ------------------------------------------------------------------ job functions

def read_sources(spark: SparkSession, leads_csv: str, customers: JdbcTarget | str, visitors: DataFrame) -> dict[str, DataFrame]:
    """The three sources: lead files with a header, the customers' database (or catalog) table, the visitors as read."""
    return {"leads": read_csv(spark, leads_csv, LEAD_SCHEMA), "customer_pii": read_table_at(spark, customers),
            "booth_visitors": visitors}


def contact_identities(spark: SparkSession, leads_csv: str, customers: JdbcTarget | str, visitors: DataFrame) -> DataFrame:
    """Link leads, customers and visitors that share an e-mail address or a phone number."""
    linked = link_identities(read_sources(spark, leads_csv, customers, visitors))
    return linked.withColumnsRenamed({"leads": "lead_rows", "customer_pii": "customer_rows", "booth_visitors": "visitor_rows"})


def contact_register(spark: SparkSession, leads_csv: str, customers: JdbcTarget | str, visitors: DataFrame,
                     export: str | None = None) -> DataFrame:
    """All contacts in one table; its contact columns are also exported as CSV, without ids and sources."""
    register = cut_lineage(stack_contacts(read_sources(spark, leads_csv, customers, visitors)))
    write_csv(drop_matching(register, "row_id|source"), export or scratch_path(spark, "contacts"))
    return register
