"""Customer personal-data jobs: typed loading, column profiling and masking.

Masking replaces every code point except the line feed with ``*`` in the
personal-data columns, so a masked value keeps its length and line breaks
while revealing nothing; the job exports to a database table and a Parquet
catalog table.  The profile is one global aggregation (each task combines
its rows into one partial row) turned into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablepipes.functions.columns import calendar_date, mask_characters
from tablepipes.session import scratch_path
from tablepipes.sinks.writers import (
    JdbcTarget,
    append_table,
    read_table_at,
    register_external_table,
    replace_table,
    stored_table,
    write_parquet,
)
from tablepipes.sources.databases import read_in_ranges

# Declared schema of the customer source: whole numbers for the ids, balance
# and points, text for everything else.
CUSTOMER_SCHEMA = [
    ("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
    ("gender", "string"), ("ip_address", "string"), ("phone_number", "string"), ("date_of_birth", "string"),
    ("SSN", "string"), ("Address", "string"), ("City", "string"), ("State", "string"),
    ("Postal_Code", "string"), ("Country", "string"), ("Account_Balance", "bigint"),
    ("loyalty_points", "bigint"), ("signup_date", "string"), ("notes_extra", "string"),
]
# Columns whose every character is masked.
MASKED_COLUMNS = ["first_name", "last_name", "ip_address", "phone_number", "email", "date_of_birth", "SSN",
                  "Address", "City", "Postal_Code", "notes_extra"]
# White space that makes a text value count as blank.
BLANK_PATTERN = r"^[ \t\r\n]*\z"


def read_customers(spark: SparkSession, source: JdbcTarget | str) -> DataFrame:
    """The customer table, from a database or a folder, with its declared schema."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in CUSTOMER_SCHEMA)
    if isinstance(source, JdbcTarget):
        return read_in_ranges(spark, source, "id").to(StructType.fromDDL(ddl))
    return spark.read.schema(ddl).parquet(f"{source.rstrip('/')}/customer_pii.parquet")


def mask_pii(customers: DataFrame, columns: list[str] = MASKED_COLUMNS) -> DataFrame:
    """Mask ``columns`` (read as text); the other columns and the column order stay."""
    return customers.select(*[mask_characters(F.col(c)).alias(c) if c in columns else F.col(c)
                              for c in customers.columns])


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, blank text values and the longest value written as text."""
    text_types = {"string", "varchar", "char"}
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        is_text = field.dataType.simpleString().split("(")[0] in text_types
        blank = F.count_if(col.rlike(BLANK_PATTERN)) if is_text else F.lit(0).cast("long")
        aggs += [F.count_if(col.isNull()).alias(f"_n{i}"), blank.alias(f"_b{i}"),
                 F.max(F.length(col.cast("string"))).cast("long").alias(f"_l{i}")]
        entries.append(F.struct(F.lit(field.name).alias("column_name"), F.col("_rows").alias("row_count"),
                                F.col(f"_n{i}").alias("null_count"), F.col(f"_b{i}").alias("blank_count"),
                                F.col(f"_l{i}").alias("max_length")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def clean_records(customers: DataFrame) -> DataFrame:
    """Text with LF line ends and no outer white space (null if nothing is left), typed dates, repeated rows once."""
    def tidy(name: str) -> Column:
        return F.nullif(F.btrim(F.regexp_replace(F.col(name), r"\r\n?", "\n"), F.lit(" \t\n")), F.lit(""))

    tidied = customers.select(*[tidy(c).alias(c) if t == "string" else F.col(c) for c, t in CUSTOMER_SCHEMA])
    parts = F.regexp_replace("date_of_birth", r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2")
    born = F.when(F.col("date_of_birth").contains("/"), parts)
    return tidied.withColumns({"date_of_birth": calendar_date(born), "signup_date": calendar_date(F.col("signup_date"))}) \
        .distinct()


# ------------------------------------------------------------------ job functions

def load_customer_records(spark: SparkSession, folder: str, destination: JdbcTarget | str | None = None) -> DataFrame:
    """Append the typed customer rows to the destination (created when absent) and return it.

    Without a destination a new catalog table is made for the run, so the
    result is exactly the rows loaded.
    """
    if destination is None:
        path = scratch_path(spark, "customer_records")
        destination = "customer_records_" + path.rsplit("-", 1)[1]
    else:
        path = None
    append_table(read_customers(spark, folder), destination, path)
    return read_table_at(spark, destination)


def mask_customer_pii(spark: SparkSession, source: JdbcTarget | str, database: JdbcTarget | str = "customers_masked_db",
                      catalog_table: str = "customers_masked", export_root: str | None = None) -> DataFrame:
    """Mask the customer table of a database or folder, replace the database table, write Parquet and (re)create its catalog table."""
    root = export_root or scratch_path(spark, "customers_masked")
    masked = mask_pii(read_customers(spark, source))
    write_parquet(masked, f"{root}/parquet")
    exported = spark.read.parquet(f"{root}/parquet")
    replace_table(exported, database, f"{root}/database" if isinstance(database, str) else None)
    register_external_table(spark, catalog_table, f"{root}/parquet")
    return spark.table(catalog_table)


def customer_pii_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_columns(read_customers(spark, folder))


def clean_customer_records(spark: SparkSession, folder: str, table: JdbcTarget | str = "customers_clean") -> DataFrame:
    """The customer table with tidy text, typed dates and no repeated rows, kept as a table."""
    return stored_table(clean_records(read_customers(spark, folder)), table)
