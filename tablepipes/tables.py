"""Reading the landed tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_partitions(spark: SparkSession, path: str, schema: str, column: str, values: Iterable) -> DataFrame:
    """The rows of a table written by this package whose first partition column has one of ``values``.

    Only the folders of these partitions are listed, however many the table has.
    """
    names = ",".join(sorted({"__HIVE_DEFAULT_PARTITION__" if value is None else str(value) for value in values}))
    return read_or_empty(spark, path, schema, f"/{column}={{{names}}}")


def read_or_empty(spark: SparkSession, path: str, schema: str, folders: str = "") -> DataFrame:
    """A table written by this package, typed and empty when nothing has been written yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path + folders)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
