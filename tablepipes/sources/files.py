"""Landed files: CSV with a header and monthly Parquet files read as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A CSV folder or file with a header; quoted fields may hold commas, quotes are doubled.

    With ``schema`` the columns are read with the declared types (unreadable
    values become null); without it every column is text, never inferred,
    so a file's values are kept exactly as written.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"') \
        .option("multiLine", True).option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Several Parquet files (such as monthly extracts) as one table, schemas merged by name."""
    return spark.read.option("mergeSchema", True).parquet(*paths)
